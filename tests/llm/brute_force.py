"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_SPACE = r"[^\x20\x09-\x0D]+"


def words(text: str | None, pattern: str) -> list[str]:
    """Lowercase ASCII letters and return the tokens that match ``pattern``."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def ngrams(items: list, width: int) -> list[tuple]:
    """Return all n-grams of size ``width``. A shorter, non-empty input forms a single n-gram."""
    width = min(width, len(items))
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1) if items]


def contamination(texts: list, benchmark: list[tuple], width: int) -> list[tuple]:
    """Return each text's word count, matched word positions and sorted matching benchmark IDs."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in ngrams(words(text, ALPHANUMERIC), width):
            ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths, results = set(map(len, ids_by_ngram)), []
    for text in texts:
        tokens = words(text, ALPHANUMERIC)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if ids := ids_by_ngram.get(tuple(tokens[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= ids
        results.append((len(tokens), sorted(matched_positions), sorted(matched_ids)))
    return results


def cluster_by_similarity(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return the ID, shingle count, minimum ID in its component and degree per (doc_id, text)."""
    shingle_sets = [set(ngrams(words(text, NON_SPACE), width)) for _, text in rows]
    min_jaccard = Fraction(threshold)
    postings = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            postings[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in postings[shingle] if j != i
        )
        neighbors.append(
            [
                j
                for j, overlap in overlaps.items()
                if overlap * min_jaccard.denominator
                >= min_jaccard.numerator
                * (len(shingles) + len(shingle_sets[j]) - overlap)
            ]
        )
    component_ids = {}
    for i in range(len(rows)):
        if i not in component_ids:
            visited, frontier = {i}, {i}
            while (
                frontier := {j for node in frontier for j in neighbors[node]} - visited
            ):
                visited |= frontier
            ids = [rows[member][0] for member in visited if rows[member][0] is not None]
            component_ids.update(dict.fromkeys(visited, min(ids, default=None)))
    return [
        (rows[i][0], len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(rows))
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each valid email, IP address, card number and phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        luhn_sum = sum(number - 9 if number > 9 else number for number in weighted)
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = re.findall(NON_SPACE, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(NON_SPACE, line)]
    eight_grams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(eight_grams)
    repeated = {
        i + k
        for i, ngram in enumerate(eight_grams)
        if counts[ngram] > 1
        for k in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    gap_counts, n_sequences = Counter(), 0
    for length in sorted(lengths, reverse=True):
        gap = next(
            (size for size in range(length, capacity) if gap_counts[size]), capacity
        )
        n_sequences += gap == capacity
        gap_counts[gap] -= 1
        gap_counts[gap - length] += 1
    return n_sequences


def count_sequences(pieces: list, capacity: int) -> int:
    """Count packed sequences, asserting that each is contiguous and within ``capacity``."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
