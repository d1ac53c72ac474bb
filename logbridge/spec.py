"""Declarative record specs.

A record spec names every field of a flat record once: its table name, the
name it carries inside JSON messages, its SQL type (which fixes the Spark type
and the sink's limits) and what ingest fills in when the field arrives empty.
Every operator derives its column expressions from a spec, so nothing in the
library is tied to one table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import types as T

# Markers for defaults that are not constants.
GENERATED_ID = "<generated id>"
CURRENT_TIME = "<current time>"

_SQL_TYPE = re.compile(
    r"^(?P<base>VARCHAR|CHAR|INT|BIGINT|DECIMAL|DATETIME)(\((?P<a>\d+)(,(?P<b>\d+))?\))?$"
)


def camel_name(snake: str) -> str:
    """Message field name of a table column: snake_case to lowerCamelCase."""
    head, *rest = snake.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


@dataclass(frozen=True)
class FieldSpec:
    """One record field.

    ``sql_type`` is one of VARCHAR(n), CHAR(1), INT, BIGINT, DECIMAL(p,s) or
    DATETIME. ``default`` is a constant, ``GENERATED_ID``, ``CURRENT_TIME`` or
    None for a field that stays null.
    """

    name: str
    sql_type: str
    default: object = None
    wire: str | None = None

    def __post_init__(self):
        if not _SQL_TYPE.match(self.sql_type):
            raise ValueError(f"unsupported SQL type {self.sql_type!r} for {self.name}")
        if self.wire is None:
            object.__setattr__(self, "wire", camel_name(self.name))

    @property
    def _parts(self):
        m = _SQL_TYPE.match(self.sql_type)
        return m.group("base"), m.group("a"), m.group("b")

    @property
    def kind(self) -> str:
        """text, char, int, bigint, decimal or timestamp."""
        base, _, _ = self._parts
        return {
            "VARCHAR": "text",
            "CHAR": "char",
            "INT": "int",
            "BIGINT": "bigint",
            "DECIMAL": "decimal",
            "DATETIME": "timestamp",
        }[base]

    @property
    def max_length(self) -> int | None:
        base, a, _ = self._parts
        return int(a) if base in ("VARCHAR", "CHAR") and a else None

    @property
    def precision(self) -> int | None:
        base, a, _ = self._parts
        return int(a) if base == "DECIMAL" else None

    @property
    def scale(self) -> int | None:
        base, _, b = self._parts
        return int(b or 0) if base == "DECIMAL" else None

    @property
    def spark_type(self) -> T.DataType:
        k = self.kind
        if k in ("text", "char"):
            return T.StringType()
        if k == "int":
            return T.IntegerType()
        if k == "bigint":
            return T.LongType()
        if k == "decimal":
            return T.DecimalType(self.precision, self.scale)
        return T.TimestampNTZType()

    @property
    def has_constant_default(self) -> bool:
        return self.default is not None and self.default not in (GENERATED_ID, CURRENT_TIME)


@dataclass(frozen=True)
class RecordSpec:
    """An ordered set of fields plus the key columns."""

    fields: tuple[FieldSpec, ...]
    key: tuple[str, ...] = field(default=())

    def __post_init__(self):
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError("duplicate field names in record spec")
        missing = [k for k in self.key if k not in names]
        if missing:
            raise ValueError(f"key columns not in spec: {missing}")

    @cached_property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @cached_property
    def by_name(self) -> dict[str, FieldSpec]:
        return {f.name: f for f in self.fields}

    @cached_property
    def wire_names(self) -> list[str]:
        return [f.wire for f in self.fields]

    @property
    def non_key(self) -> list[FieldSpec]:
        return [f for f in self.fields if f.name not in self.key]

    def of_kind(self, *kinds: str) -> list[FieldSpec]:
        return [f for f in self.fields if f.kind in kinds]

    @cached_property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type, f.name not in self.key) for f in self.fields]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.spark_type.simpleString()}" for f in self.fields)


def parse_field_table(text: str) -> tuple[FieldSpec, ...]:
    """Build field specs from lines of ``name  SQL-type  default``.

    The default is a quoted text constant, a number, ``id`` (generated id),
    ``now`` (current time) or ``-`` (stays null).
    """
    out = []
    for line in text.strip().splitlines():
        line = line.strip()
        if not line or line.startswith("#"):
            continue
        name, sql_type, default = line.split(None, 2)
        default = default.strip()
        if default == "-":
            value = None
        elif default == "id":
            value = GENERATED_ID
        elif default == "now":
            value = CURRENT_TIME
        elif default.startswith("'") and default.endswith("'"):
            value = default[1:-1]
        else:
            value = int(default)
        out.append(FieldSpec(name, sql_type, value))
    return tuple(out)


# The item record: its 88 columns in table order, with the sink's SQL types and
# the value ingest fills in for a null (quoted text, a number, "id" for a
# generated id, "now" for the current time, "-" for a field that stays null).
ITEM_FIELDS = parse_field_table(
    """
    item_id                  VARCHAR(64)    id
    item_level               INT            0
    item_number_type         VARCHAR(32)    'UNKNOWN'
    prefix                   INT            0
    allocator_system         VARCHAR(64)    'DEFAULT'
    business_unit_id         INT            0
    catch_weight_ind         VARCHAR(1)     'N'
    class_id                 INT            0
    colour_dsc               VARCHAR(128)   -
    colour_group_id          VARCHAR(32)    'None'
    colour_id                VARCHAR(32)    'UNKNOWN'
    colour_range_id          INT            0
    company_id               INT            0
    count_on_us_id           VARCHAR(32)    -
    create_dte               DATETIME       now
    dept_id                  INT            0
    discipline               VARCHAR(32)    -
    domain_id                INT            0
    flavour_dsc              VARCHAR(128)   -
    flavour_group_id         VARCHAR(32)    -
    flavour_id               VARCHAR(32)    -
    flavour_range_id         INT            0
    forecast_ind             VARCHAR(1)     'N'
    free_range_id            VARCHAR(32)    -
    from_temp                INT            0
    group_id                 INT            0
    high_max_temp            INT            0
    high_min_temp            INT            0
    item_grandparent         VARCHAR(64)    -
    item_parent              VARCHAR(64)    -
    kidz_id                  VARCHAR(32)    -
    orderable_ind            VARCHAR(1)     'N'
    pack_ind                 VARCHAR(1)     'N'
    pack_member              VARCHAR(32)    -
    pack_qty                 DECIMAL(18,4)  -
    phase_id                 INT            1
    price_mark_ind           VARCHAR(1)     'N'
    primary_ref_item_ind     VARCHAR(1)     'N'
    primary_size_dsc         VARCHAR(64)    -
    primary_size_group_id    VARCHAR(32)    -
    primary_size_id          VARCHAR(32)    -
    primary_size_range_id    INT            0
    product_group_scaling    VARCHAR(32)    -
    product_id               VARCHAR(64)    -
    reference_item_ind       VARCHAR(1)     'N'
    scent_dsc                VARCHAR(64)    -
    scent_group_id           VARCHAR(32)    -
    scent_id                 VARCHAR(32)    -
    scent_range_id           INT            0
    season_id                INT            0
    secondary_size_dsc       VARCHAR(64)    -
    secondary_size_group_id  VARCHAR(32)    -
    secondary_size_id        VARCHAR(32)    -
    secondary_size_range_id  INT            0
    sellable_ind             VARCHAR(1)     'N'
    short_dsc                VARCHAR(128)   'N/A'
    simple_pack_ind          VARCHAR(1)     'N'
    size_profile_ind         VARCHAR(1)     'N'
    standard_uom             VARCHAR(16)    'EA'
    status                   VARCHAR(16)    'A'
    sub_group_id             INT            0
    subclass_id              INT            0
    supplier_no              INT            0
    to_temp                  INT            0
    tran_ind                 VARCHAR(1)     'N'
    tran_level               INT            0
    std_colour               VARCHAR(32)    'UNKNOWN'
    std_size                 VARCHAR(32)    'UNKNOWN'
    std_static_mass          DECIMAL(18,4)  0
    std_style                VARCHAR(64)    id
    std_style_colour         VARCHAR(64)    'UNKNOWN'
    variable_weight_ind      CHAR(1)        'N'
    loose_prod_ind           CHAR(1)        'N'
    item_scale_ind           CHAR(1)        'N'
    legacy_sku_no            VARCHAR(32)    'N/A'
    legacy_random_mass_ind   CHAR(1)        'N'
    legacy_vat_ind           CHAR(1)        'N'
    action_ind               CHAR(1)        'N'
    extract_seq_no           BIGINT         0
    vat_cde                  VARCHAR(8)     'S'
    vat_rate                 DECIMAL(6,4)   0
    source_system            VARCHAR(32)    'UNKNOWN'
    vpn_no                   VARCHAR(32)    'N/A'
    ext_ref_no               VARCHAR(64)    'N/A'
    item_long_desc           VARCHAR(255)   'No Description'
    segregation_ind          VARCHAR(1)     'N'
    prod_class               VARCHAR(32)    'N/A'
    last_update_dte          DATETIME       now
    """
)

ITEM_SPEC = RecordSpec(ITEM_FIELDS, key=("item_id",))
