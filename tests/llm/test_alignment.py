"""Alignment of two tokenizers, compared with all pairs of tokens of each text."""

import hashlib
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from logbridge.llm import alignment
from logbridge.llm.bpe import rank_file, tokenizer_file

from .rows import frame, odd_texts

FILES = [tokenizer_file(alignment.BYTE_FILE), tokenizer_file(alignment.PIECE_FILE)]


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def by_hand(texts):
    """Alignment of (key, text) pairs token by token, with the tokenizers' own libraries."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    value = {}
    other = 256
    for b in range(256):
        if 33 <= b < 127 or 161 <= b < 173 or b >= 174:
            value[chr(b)] = b
        else:
            value[chr(other)] = b
            other += 1

    def piece(i):
        p = pieces.IdToPiece(i)
        return bytes([int(p[3:5], 16)]) if pieces.IsByte(i) else p.replace("▁", " ").encode()

    found = {}
    for key, text in texts:
        want = b" " + (text or "").encode()
        a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in pieces.encode(text or "")]
        if not text or b"".join(t for _, t in a) != want or b"".join(t for _, t in b) != want:
            found[key] = ([], [], [], [])
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, low = [], 0
        for high in ends:
            groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)))
            low = high
        found[key] = (a, b, links, groups)
    counts = Counter(p for *_, links, _ in found.values() for p in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return {
        k: (len(a), len(b), len(g), len(l), sum(counts[p] == most[p[0]] for p in l), sum(counts[p] for p in l),
            hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for k, (a, b, l, g) in found.items()
    }


def test_alignment_equals_all_pairs_of_tokens(spark):
    texts = [(i, t) for i, t in odd_texts() if len(t or "") < 3000]
    texts += [(100, "<|endoftext|> <s> </s>"), (101, "low ▁ line"), (102, "a  b   c\n\n\td"), (103, "naïve café – 東京 🙂"), (104, "x" * 700)]
    expected = by_hand(texts)
    assert expected[101][0] == 0 and expected[100][0] > 0
    files = [rank_file(f) for f in FILES]
    # All pairs frequent, some, and none.
    for frequent in (alignment.FREQUENT, 300, 0):
        rows = alignment.align(frame(spark, texts), *files, frequent=frequent).collect()
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
        assert got == expected


def test_repeated_rows_and_empty_tables(spark):
    files = [rank_file(f) for f in FILES]
    twice = alignment.align(frame(spark, [(1, "one two"), (1, "one two"), (2, None)]), *files).collect()
    assert sorted((r.doc_id, r.count_sum == 2 * r.n_links) for r in twice) == [(1, True), (1, True), (2, True)]
    assert alignment.align(frame(spark, []), *files).collect() == []
