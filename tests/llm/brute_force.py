"""Naive reference implementations of the operators. ``texts`` maps document IDs to texts."""

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def windows(tokens, length):
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def covered_positions(starts, length):
    return {pos for start in starts for pos in range(start, start + length)}


def positions_to_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, stops))


def repeated_bytes(texts, length, keep_first):
    """Deduplicate byte n-grams and return each text's removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    counts = Counter(w for d in encoded.values() for w in windows(d, length))
    seen = set()
    result = {}
    for doc_id, data in encoded.items():
        starts = []
        for start, window in enumerate(windows(data, length)):
            if window in seen if keep_first else counts[window] > 1:
                starts.append(start)
            seen.add(window)
        removed = covered_positions(starts, length)
        result[doc_id] = positions_to_spans(removed), bytes(
            b for pos, b in enumerate(data) if pos not in removed
        )
    return result


def repeated_words(texts, length):
    """Drop word n-grams seen in earlier texts; return removed spans and remaining words by ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_on_whitespace(text)
        ngrams = windows(words, length)
        removed = covered_positions(
            (start for start, ngram in enumerate(ngrams) if ngram in seen), length
        )
        seen.update(ngrams)
        result[doc_id] = positions_to_spans(removed), [
            w for pos, w in enumerate(words) if pos not in removed
        ]
    return result


def phrase_matches(texts, items, window, slop):
    """Return ``(doc_id, start, stop, item_id, item_start)`` for every phrase match."""
    matches = set()
    for item_id, item_text in items:
        item_words = normalized_words(item_text)
        phrases = (
            windows(item_words, min(window, len(item_words))) if item_words else []
        )
        for doc_id, text in texts.items():
            words = normalized_words(text)
            for item_start, phrase in enumerate(phrases):
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    remaining = list(phrase)
                    search_window = words[start : start + len(phrase) + slop]
                    for stop, word in enumerate(search_window, start + 1):
                        remaining = remaining[word == remaining[0] :]
                        if not remaining:
                            matches.add((doc_id, start, stop, item_id, item_start))
                            break
    return matches


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def duplicate_groups(texts, threshold=0.8, length=5):
    """Map each document to the smallest ID in its connected component of near-duplicates."""
    words = {doc_id: normalized_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: Counter(windows(w, min(length, len(w))))
        for doc_id, w in words.items()
        if w
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlaps = (
            a in shingles
            and b in shingles
            and not shingles[a].keys().isdisjoint(shingles[b].keys())
        )
        is_similar = (
            overlaps and weighted_jaccard(shingles[a], shingles[b]) >= threshold
        )
        if group_ids[a] != group_ids[b] and (
            is_similar or (texts[a] or "") == (texts[b] or "")
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if g == max_id else g for doc_id, g in group_ids.items()
            }
    return group_ids


def statistics(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for a text."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = covered_positions(
        (i for i, ngram in enumerate(trigrams) if counts[ngram] > 1), 3
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def sainte_lague(votes, seats):
    """Allocate seats to parties one at a time using the Sainte-Laguë method."""
    allocation = dict.fromkeys(sorted(votes), 0)
    for _ in range(seats if any(votes.values()) else 0):
        allocation[
            max(
                allocation,
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def mix_targets(sizes, weights, total, epochs=3):
    """Allocate the total by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            s: epochs * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def importance(
    texts, target_texts, max_ngram=1, num_buckets=10_000, percent=10, min_words=20
):
    """Return the importance resampling ``(n_features, weight, score, rank)`` for each text."""

    def hash_ngrams(text):
        ngrams = (
            w
            for n in range(1, max_ngram + 1)
            for w in windows(normalized_words(text), n)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    features_by_doc = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    raw_counts = Counter(
        bucket for features in features_by_doc.values() for bucket in features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    ratio = {
        bucket: (target_counts[bucket] + 1) * raw_total / ((count + 1) * target_total)
        for raw_total, target_total in [
            (raw_counts.total() + num_buckets, target_counts.total() + num_buckets)
        ]
        for bucket, count in raw_counts.items()
    }
    rows = {}
    for doc_id, features in features_by_doc.items():
        weight = sum(math.floor(1000 * math.log(ratio[b])) for b in features) // max(
            len(features), 1
        )
        doc_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((doc_hash + 0.5) / 2**32)))
        rows[doc_id] = len(features), weight, weight + gumbel_noise
    eligible = [
        doc_id
        for doc_id, text in texts.items()
        if len(normalized_words(text)) >= min_words
    ]
    sampled = sorted(eligible, key=lambda doc_id: (-rows[doc_id][2], doc_id))[
        : len(eligible) * percent // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sampled, 1)}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


def hard_negatives(rows, step):
    """Mine triplets from ``(id, vector, label)`` rows, with IDs divisible by ``step`` as anchors."""
    valid = {
        row_id: ([math.floor(256 * x) for x in vector], label)
        for row_id, vector, label in rows
        if None not in (row_id, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
    }
    triplets = []
    for anchor, (anchor_vector, anchor_label) in (
        (i, valid[i]) for i in valid if i % step == 0
    ):
        scores = {
            i: sum(x * y for x, y in zip(anchor_vector, v))
            for i, (v, _) in valid.items()
        }
        ranking = sorted(
            valid.keys() - {anchor}, key=lambda row_id: (-scores[row_id], row_id)
        )
        negatives = [row_id for row_id in ranking if valid[row_id][1] != anchor_label]
        for positive in [
            row_id for row_id in ranking if valid[row_id][1] == anchor_label
        ][:5]:
            candidates = [
                n
                for n in negatives
                if 30 * scores[positive] <= 100 * scores[n] <= 90 * scores[positive]
            ]
            for rank, negative in enumerate(candidates[:10], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


def feistel(key, tweak, digits, radices):
    """Run ten Feistel rounds, adding a keyed hash of odd positions to even ones and vice versa."""

    def digest(*parts):
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    digits = list(digits)
    context = digest(digest(key), tweak, radices)
    for round_index in range(10):
        round_hash = xxh64_intdigest(
            digest(context, round_index, digits[1 - round_index % 2 :: 2]).encode(), 42
        )
        for pos in range(round_index % 2, len(digits), 2):
            shift = (
                xxh64_intdigest(pos.to_bytes(4, "little"), round_hash) ^ 2**63
            ) - 2**63
            digits[pos] = (digits[pos] + shift) % radices[pos]
    return digits


def contamination(texts, items, length=13):
    """Return ``n_words``, ``n_hit`` and the sorted matching item IDs for each text."""
    ngram_index = {}
    for item_id, words in (
        (item_id, normalized_words(text)) for item_id, text in items
    ):
        for ngram in windows(words, min(length, len(words))) if words else []:
            ngram_index.setdefault(ngram, set()).add(str(item_id))
    result = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words, hits, item_ids = normalized_words(text), set(), set()
        for start, ngram in (
            pair for n in ngram_sizes for pair in enumerate(windows(words, n))
        ):
            if ngram in ngram_index:
                hits = hits | covered_positions([start], len(ngram))
                item_ids = item_ids | ngram_index[ngram]
        result[doc_id] = len(words), len(hits), sorted(item_ids)
    return result


def recurrent_logit(weights, inputs):
    """Compute one window's logit step by step, using a bidirectional GRU with attention."""

    def run_gru(direction, embeddings):
        state = np.zeros(weights["recurrent"].shape[2])
        for x in embeddings:
            input_proj = (
                weights["input"][direction] @ x + weights["gate_bias"][direction, :, 0]
            )
            x_gates, h_gates = np.split(input_proj, 3), np.split(
                weights["recurrent"][direction] @ state, 3
            )
            update, reset = (
                1 / (1 + np.exp(-x_gates[gate] - h_gates[gate])) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                x_gates[2] + reset * h_gates[2]
            )
            yield state

    states = np.hstack((list(run_gru(0, inputs)), list(run_gru(1, inputs[::-1]))[::-1]))
    attention = [
        np.exp(weights["query"][0] @ np.tanh(weights["attention"] @ s)) for s in states
    ]
    return (
        weights["output"][0] @ np.average(states, 0, attention)
        + weights["output_bias"][0]
    )
