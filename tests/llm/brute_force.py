"""Brute-force reference implementations of the exact corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def covered(windows, counts):
    return {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(len(window))
    }


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_repeated_words = len(covered(windows, Counter(windows)))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
    )


def similarity_groups(rows, shingle_words, threshold_pct):
    """Cluster by all-pairs Jaccard similarity and return (doc id, shingle count, component id, link count) per row."""
    tokenized = [split_words((text or "").translate(ASCII_LOWER)) for _, text in rows]
    shingles = [
        set(sliding_windows(words, min(shingle_words, len(words)))) if words else set()
        for words in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        sizes = sorted([len(shingles[a]), len(shingles[b])])
        overlap = (
            len(shingles[a] & shingles[b])
            if 100 * sizes[0] >= threshold_pct * sizes[1]
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
            link_counts.update([a, b])
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles[i]), component_ids[i], link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def remove_recurring_lines(rows, min_documents, keep_first):
    """Return (doc id, cleaned text, line count, dropped line count) for each row."""

    def normalize_line(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    line_index = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        for position, line in enumerate((row[1] or "").split("\n")):
            line_index[normalize_line(line)].append((row, position))
    recurring = [
        postings
        for key, postings in line_index.items()
        if key and len({row for row, _ in postings}) >= min_documents
    ]
    dropped = {posting for postings in recurring for posting in postings[keep_first:]}
    results = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (row, position) not in dropped
        ]
        results.append(
            (
                row[0],
                row[1] and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def without_repeated_spans(rows, window_size):
    """Return (doc id, word count, removed word count, cleaned text) for each row."""
    ngram_counts = Counter(
        ngram
        for _, text in set(rows)
        for ngram in sliding_windows(split_words(text), window_size)
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removed = covered(sliding_windows(words, window_size), ngram_counts)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def greedy_tiles(item, document, min_match):
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(document)):
                pairs = [*zip(item[a:], document[b:]), (None, None)]
                length = next(
                    i for i, (x, y) in enumerate(pairs) if x is None or x != y
                )
                longest_match = (
                    (a, b, length) if length > longest_match[2] else longest_match
                )
        a, b, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        item[a : a + length] = document[b : b + length] = [None] * length


def _extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_identifier_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in IDENTIFIERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def best_fit_fills(lengths, capacity):
    """Return the bin loads from best-fit decreasing bin packing, in ascending order."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
