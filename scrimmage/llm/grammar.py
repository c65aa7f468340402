"""Re-Pair grammar compression of one shard of token ids."""

from dataclasses import dataclass

import numpy as np

from scrimmage.llm.tasks import lengths_to_offsets, concat_ranges, run_lengths

# Storing a rule takes two symbols and a length, so it only saves space with four or more uses.
MIN_PAIR_COUNT = 4
# Maximum number of ids compressed together. Bounds the working memory for very long documents.
BLOCK_IDS = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols, where symbols below ``terminals`` are token ids.

    Nonterminal ``terminals + i`` expands to the symbol pair ``rules[i]``, and recursively to ``lengths[i]`` ids.
    """

    terminals: int
    sequence: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, using the rule lengths to expand only the symbols in that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        start = max(start, 0)
        stop = min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), "<u4")
        if not ids.size:
            return ids
        symbol_range = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        symbols = self.sequence[symbol_range]
        positions = offsets[symbol_range] - start
        while symbols.size:
            # A nonterminal is only a placeholder here; the first of its ids overwrites it later.
            ids[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols.take(nonterminals).astype(np.intp) - self.terminals, axis=0
            ).T
            positions = positions.take(nonterminals)
            splits = positions + symbol_lengths.take(left)
            in_range = np.concatenate([splits > 0, splits < len(ids)])
            symbols = np.concatenate([left, right])[in_range]
            positions = np.concatenate([positions, splits])[in_range]
        return ids


def compress(ids: np.ndarray, block_size: int = BLOCK_IDS) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs ``MIN_PAIR_COUNT`` times within a block."""
    num_terminals = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0:
        raise ValueError("token ids must not be negative")
    blocks, rule_offset = [], 0
    for start in range(0, max(len(ids), 1), block_size):
        sequence, rules, lengths = _compress_block(
            ids[start : start + block_size], num_terminals
        )
        if rule_offset:
            sequence[sequence >= num_terminals] += rule_offset
            rules[rules >= num_terminals] += rule_offset
        blocks.append((sequence, rules, lengths))
        rule_offset += len(rules)
    return Grammar(num_terminals, *map(np.concatenate, zip(*blocks, strict=True)))


def _compress_block(
    ids: np.ndarray, num_terminals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress one block and return its sequence, rules and rule lengths.

    Standard Re-Pair replaces one pair per pass; this replaces every frequent pair with a higher priority
    than the pairs it overlaps. Symbols form a linked list and keep the position of their first id. A rare
    pair can never become frequent, so each pass counts only new pairs and those frequent in the previous pass.
    """
    size = len(ids)
    symbols = ids.astype(np.int32)
    next_pos = np.arange(1, size + 2)
    prev_pos = np.arange(-1, size)
    rules = [np.empty((0, 2), np.int32)]
    lengths = [np.empty(0, np.int64)]
    next_symbol = num_terminals
    positions = np.arange(size - 1)
    while True:
        positions, right_pos, pair_ids, priority = _find_frequent_pairs(
            symbols, positions, next_pos.take(positions)
        )
        if not positions.size:
            return (
                symbols.compress(symbols >= 0),
                np.concatenate(rules),
                np.concatenate(lengths),
            )
        overlaps_next = right_pos[:-1] == positions[1:]
        lower_than_next = priority[:-1] < priority[1:]
        suppressed = np.append(overlaps_next & lower_than_next, False)
        suppressed[1:] |= overlaps_next & ~lower_than_next
        selected = np.flatnonzero(~suppressed)
        pair_ids = pair_ids.take(selected)
        frequent_pairs = np.flatnonzero(np.bincount(pair_ids) >= MIN_PAIR_COUNT)
        pair_to_rule = np.full(pair_ids.max() + 1, -1)
        pair_to_rule[frequent_pairs] = np.arange(len(frequent_pairs))
        rule_ids = pair_to_rule.take(pair_ids)
        selected = selected.compress(rule_ids >= 0)
        rule_ids = rule_ids.compress(rule_ids >= 0)
        left_pos = positions.take(selected)
        right_pos = right_pos.take(selected)
        end_pos = next_pos.take(right_pos)

        representatives = np.empty(len(frequent_pairs), np.intp)
        representatives[rule_ids] = np.arange(len(rule_ids))
        rules.append(
            np.stack(
                [
                    symbols[left_pos[representatives]],
                    symbols[right_pos[representatives]],
                ],
                axis=1,
            )
        )
        lengths.append(end_pos[representatives] - left_pos[representatives])
        symbols[left_pos], symbols[right_pos] = (next_symbol + rule_ids).astype(
            np.int32
        ), -1
        next_pos[left_pos], prev_pos[end_pos] = end_pos, left_pos
        next_symbol += len(frequent_pairs)

        is_candidate = np.zeros(size + 1, bool)
        is_candidate[positions] = is_candidate[prev_pos.take(left_pos)] = True
        is_candidate[right_pos] = is_candidate[prev_pos[size]] = is_candidate[size] = (
            False
        )
        positions = np.flatnonzero(is_candidate)


def _find_frequent_pairs(
    symbols: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the left position, right position, pair id and priority of each occurrence of a frequent pair.

    Priorities are distinct and increase with each doubling of the count. Ties are broken pseudo-randomly,
    so that a long repeat shrinks along its whole length instead of from one end.
    """
    left = symbols.take(left_pos)
    right = symbols.take(right_pos)
    keys = np.stack([left, right], axis=1).view(np.int64).ravel()
    # Pairs overlap in a run of one symbol. Give every second pair a unique key so that it is not counted.
    equal_pairs = np.flatnonzero(left == right)
    if equal_pairs.size > 1:
        starts = np.flatnonzero(
            left_pos[equal_pairs] != np.roll(right_pos[equal_pairs], 1)
        )
        overlapping = equal_pairs[
            concat_ranges(np.zeros_like(starts), run_lengths(starts, len(equal_pairs)))
            % 2
            == 1
        ]
        keys[overlapping] = -overlapping

    representatives = _representative_indices(keys.view(np.uint64))
    counts = np.bincount(representatives)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    pair_id_lookup = np.full(len(counts), -1, np.int32)
    pair_id_lookup[frequent] = np.arange(len(frequent))
    pair_ids = pair_id_lookup.take(representatives)
    selected = np.flatnonzero(pair_ids >= 0)
    pair_ids = pair_ids.take(selected).astype(np.intp)
    priority = (
        np.frexp(counts[frequent])[1] * BLOCK_IDS + frequent * 0x9E377 % BLOCK_IDS
    )
    return (
        left_pos.take(selected),
        right_pos.take(selected),
        pair_ids,
        priority.astype(np.int32).take(pair_ids),
    )


def _representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each key to the index of one representative of all equal keys, rehashing recursively on collisions."""
    keys, bits = keys * _HASH_MULTIPLIER, len(keys).bit_length() + 1
    slots = (keys >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.int32)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    representatives = table.take(slots).astype(np.intp)
    collisions = np.flatnonzero(keys.take(representatives) != keys)
    if collisions.size:
        representatives[collisions] = collisions.take(
            _representative_indices(keys.take(collisions))
        )
    return representatives
