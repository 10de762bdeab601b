"""Brute-force reference implementations of the corpus operators, in pure Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^ \t\n\v\f\r]+")


def find_marked_spans(mask: bytes) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", mask)]


def remove_spans(data: bytes, spans) -> bytes:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def find_duplicate_substrings(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans.append(find_marked_spans(mask))
    return spans


def shingles(text: bytes, weighted: bool, width: int = 5) -> Counter:
    words = text.lower().split()
    ngrams = [
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    ]
    return Counter(ngrams if weighted else set(ngrams))


def jaccard(left: Counter, right: Counter) -> Fraction:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return Fraction(overlap, left.total() + right.total() - overlap)


def cluster_similar_texts(texts: list[bytes], weighted: bool) -> list[int]:
    """Label each text with the lowest index in its connected component of the similarity graph."""
    bags = [shingles(text, weighted) for text in texts]
    inverted_index = defaultdict(list)
    for index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(index)
    groups = {tuple(group) for group in inverted_index.values()}
    labels = list(range(len(texts)))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if labels[a] != labels[b] and jaccard(bags[a], bags[b]) >= Fraction(4, 5):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def paragraph_spans(text: bytes, n_words: int) -> list[tuple[int, int]]:
    spans, start, prev_is_short = [], 0, False
    for line in text.split(b"\n"):
        is_short = 0 < len(line.split()) < n_words
        span_start = spans.pop()[0] if is_short and prev_is_short else start
        spans.append((span_start, start + len(line)))
        start, prev_is_short = start + len(line) + 1, is_short
    return [
        (start, end) for start, end in spans if len(text[start:end].split()) >= n_words
    ]


def find_duplicate_paragraphs(
    docs: list[tuple[int, bytes]], n_words: int
) -> list[list[tuple[int, int]]]:
    masks = [bytearray(len(text)) for _, text in docs]
    occurrences = defaultdict(list)
    paragraphs = [
        (row, *span)
        for row, (_, text) in enumerate(docs)
        for span in paragraph_spans(text, n_words)
    ]
    paragraph_texts = [docs[row][1][start:end] for row, start, end in paragraphs]
    for paragraph, group in zip(
        paragraphs, cluster_similar_texts(paragraph_texts, False)
    ):
        occurrences[group].append(paragraph)
    for row, (_, text) in enumerate(docs):
        spans = [m.span() for m in re.finditer(rb"\S+", text)]
        words = text.lower().split()
        for i in range(len(words) - n_words + 1):
            ngram = b" ".join(words[i : i + n_words])
            occurrences[ngram].append((row, spans[i][0], spans[i + n_words - 1][1]))
    for group in occurrences.values():
        min_doc_id = min(docs[row][0] for row, _, _ in group)
        for row, start, end in group:
            if docs[row][0] > min_doc_id:
                masks[row][start:end] = b"\1" * (end - start)
    return [find_marked_spans(mask) for mask in masks]


def compute_base_metrics(text: str) -> dict[str, int | bool]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def classify_url(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(suffix + prefix),
            len(suffix),
            verdict == "block",
            suffix + prefix,
            verdict,
        )
        for suffix, prefix, verdict in rules
        if (host == suffix or host.endswith(f".{suffix}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def top_k_dot_products(queries, items, k: int) -> list[tuple[int, int, int, int]]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(results)


def find_secrets_by_pattern(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    lower_text = text.encode().lower().decode()
    matches = [
        *[
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, lower_text)
            if len(m[2]) >= 8
        ],
        *[("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{12,}", text)],
        *[
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ],
    ]
    return sorted(matches, key=lambda span: span[1])
