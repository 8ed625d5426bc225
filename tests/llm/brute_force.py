"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Text = str | None


def words(text: Text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: Text) -> str:
    return (text or "").translate(_LOWER)


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    """Return all windows of `width` items. A shorter, non-empty input produces a single window."""
    return [
        tuple(items[i : i + width])
        for i in range(max(len(items) - width + 1, bool(items)))
    ]


def jaccard_clusters(
    texts: Sequence[Text], threshold_pct: int = 80, width: int = 5
) -> list[tuple[int, int]]:
    """Return each text's distinct shingle count and the lowest index in its connected component."""
    shingles = [set(sliding_windows(words(lower(text)), width)) for text in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and 100 * overlap >= threshold_pct * len(shingles[i] | shingles[j])
            and labels[i] != labels[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))


def find_true_runs(flags: Iterable[bool]) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        if flag:
            spans.append((offset, offset + run_length))
        offset += run_length
    return spans


def repeat_spans(
    texts: Sequence[Text], min_length: int = 200
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    spans = []
    for data in encoded:
        is_repeated = [False] * len(data)
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                is_repeated[i : i + min_length] = [True] * min_length
        spans.append(find_true_runs(is_repeated))
    return spans


def remove_spans(text: Text, spans: Sequence[tuple[int, int]]) -> bytes:
    data = (text or "").encode()
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def contamination(
    texts: Sequence[Text], items: Sequence[tuple], width: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matching benchmark item IDs."""

    def tokenize(text: Text) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(tokenize(text), width):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for i in range(len(doc_words) - size + 1):
                if (ngram := tuple(doc_words[i : i + size])) in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def text_quality_metrics(text: Text) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 10 or 100 * num_repeated > 20 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def tokens(text: Text) -> list[str]:
    return [*words(lower(text)), ""]


def unigram_scores(
    train_texts: Sequence[Text], texts: Sequence[Text]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and unigram log probability."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(doc),
            sum(t in counts for t in doc),
            sum(math.log10((counts[t] + 0.1) / total) for t in doc),
        )
        for doc in map(tokens, texts)
    ]


def kneser_ney_scores(
    train_texts: Sequence[Text], texts: Sequence[Text], discount: float, prior: float
) -> list[float]:
    def get_trigrams(text: Text) -> list[tuple]:
        return sliding_windows([None, None, *tokens(text)], 3)

    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_context = defaultdict(Counter)
    for (first, middle, last), count in Counter(
        ngram for text in train_texts for ngram in get_trigrams(text)
    ).items():
        counts_by_context[first, middle][last] += count
        counts_by_context[middle][last] += 1

    def estimate_probability(first: Text, middle: Text, last: str) -> float:
        probability = (counts[last] + 0.1) / total
        for next_counts in filter(
            None,
            (counts_by_context.get(middle), counts_by_context.get((first, middle))),
        ):
            backoff_mass = (prior + discount * len(next_counts)) * probability
            probability = (max(next_counts[last] - discount, 0) + backoff_mass) / (
                next_counts.total() + prior
            )
        return probability

    return [
        sum(math.log10(estimate_probability(*ngram)) for ngram in get_trigrams(text))
        for text in texts
    ]


def match_url_rule(url: Text, rules: Sequence) -> tuple[str, str, Text, Text]:
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, best_match and best_match.name, best_match and best_match.verdict
