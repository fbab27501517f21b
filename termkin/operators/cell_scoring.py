"""Per-task scoring kernel for similarity search, run on rows that Spark has sorted by cell.

A cell contains the probes (query postings) and entries (document postings) of one term. A join
would produce a row to shuffle and aggregate for every probe-entry pair, and most would then be
discarded. Here each pair costs one multiplication, and only each probe's top matches are emitted.

Input rows are sorted by `cell`, then `doc_id`, and have these columns:

    terms, weights          the posting's prefix
    reach                   an entry's score bound factor, or the minimum a probe requires
    doc_id                  set for entries
    query_id, depth, floor  set for probes: return the top `depth` scores of at least `floor`
    gain                    set for probes: an entry's reach times this is its score upper bound
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from termkin.functions.scores import TIE_TOLERANCE

# Batch sizes: small cells are processed together, and large ones are split into chunks of probes.
_BYTES_PER_PASS = 2**20
_PRODUCTS_PER_RUN = 2**17

# Initial number of candidates scored per requested match, and its growth factor per iteration.
_WIDENING = 8


def score_cells(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (by, query_id, doc_id, similarity), scored by prefix dot product."""
    for rows in _rebatch_by_cell(batches):
        for probes, entries, scores in _find_top_matches(rows):
            matches = rows.select([*by, "query_id"]).take(probes)
            matches = matches.append_column("doc_id", rows["doc_id"].take(entries))
            yield from matches.append_column(
                "similarity", pa.array(scores)
            ).to_batches()


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no cell is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        split_at = np.searchsorted(cells, cells[-1])
        if (
            split_at > 0
            and batch.nbytes + sum(part.nbytes for part in buffer) >= _BYTES_PER_PASS
        ):
            yield pa.Table.from_batches([*buffer, batch[:split_at]]).combine_chunks()
            buffer, batch = [], batch[split_at:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _find_top_matches(
    rows: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, entry indices and scores of top matches; earlier entries win ties.

    A probe with many candidates scores those with the highest reach first. This raises its
    minimum score, which often prunes all remaining candidates.
    """
    index = _CellInvertedIndex(rows)
    min_score, min_reach, gain, depth = (
        np.array(rows[c]) for c in ("floor", "reach", "gain", "depth")
    )
    probes = np.flatnonzero(~index.is_entry)
    multiplier = _WIDENING
    while len(probes):
        n_candidates = index.count_partners(probes, min_reach[probes])
        n_scored = np.minimum(n_candidates, multiplier * depth[probes]).astype(np.int64)
        is_pending = np.zeros(rows.num_rows, bool)
        is_pending[probes] = n_scored < n_candidates
        for probe, entry, score in index.dot_products(probes, n_scored):
            valid = np.flatnonzero((score >= min_score[probe]) & (score > 0))
            order, rank = _rank_per_probe(probe[valid], entry[valid], score[valid])
            probe, entry, score = (
                column[valid[order]] for column in (probe, entry, score)
            )
            is_final = (rank <= depth[probe]) & ~is_pending[probe]
            yield probe[is_final], entry[is_final], score[is_final]
            is_kth = rank == depth[probe]
            new_min_score = score[is_kth] - TIE_TOLERANCE
            np.maximum.at(min_score, probe[is_kth], new_min_score)
            np.maximum.at(min_reach, probe[is_kth], new_min_score / gain[probe[is_kth]])
        probes = np.flatnonzero(is_pending)
        multiplier = multiplier * _WIDENING


def _rank_per_probe(
    probe: np.ndarray, entry: np.ndarray, score: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort each probe's scores descending, and the ranks in that order."""
    is_first = np.diff(probe, prepend=-1) != 0
    group = np.cumsum(is_first) - 1
    quantized = np.floor(score * 1e6 + 0.5).astype(np.int64)
    key = (group * (quantized.max(initial=0) + 1) - quantized) * (
        entry.max(initial=0) + 1
    ) + entry
    return (
        np.argsort(key),
        np.arange(1, len(group) + 1) - np.flatnonzero(is_first)[group],
    )


class _CellInvertedIndex:
    """Inverted index over the entries of a batch of cells.

    Entries are ordered by cell and descending reach, so each probe's candidates are contiguous.
    """

    def __init__(self, rows: pa.Table):
        self.is_entry = rows["depth"].is_null().to_numpy()
        self.cell = np.unique(rows["cell"].to_numpy(), return_inverse=True)[1]
        sort_key = self._level(self.cell, rows["reach"].to_numpy())
        entries = np.flatnonzero(self.is_entry)
        self.entries = entries[np.argsort(sort_key[entries])]
        self.levels = sort_key[self.entries]
        self.first_entry = np.searchsorted(self.cell[self.entries], self.cell)

        terms = rows["terms"].chunk(0)
        self.length = terms.value_lengths().to_numpy()
        self.start = np.cumsum(self.length) - self.length
        term_ids = (
            terms.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        self.term_key = term_ids * len(entries)
        self.weight = rows["weights"].chunk(0).flatten().to_numpy()

        weight_idx, entry_idx = self._elements(self.entries)
        keys = self.term_key[weight_idx] + entry_idx
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holder = entry_idx[order]
        self.held_weight = self.weight[weight_idx[order]]

    def count_partners(self, probes: np.ndarray, min_reach: np.ndarray) -> np.ndarray:
        """Count the entries in each probe's cell whose reach is at least `min_reach`."""
        end = np.searchsorted(
            self.levels, self._level(self.cell[probes], min_reach), side="right"
        )
        return end - self.first_entry[probes]

    def dot_products(
        self, probes: np.ndarray, n_candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (probe, entry, score) for the first `n_candidates` entries in each probe's cell."""
        chunk_ids = np.cumsum(n_candidates * self.length[probes]) // _PRODUCTS_PER_RUN
        splits = np.flatnonzero(np.diff(chunk_ids)) + 1
        for probe, size in zip(
            np.split(probes, splits), np.split(n_candidates, splits), strict=True
        ):
            low = self.first_entry[probe]
            weight_idx, probe_idx = self._elements(probe)
            low_key = self.term_key[weight_idx] + low[probe_idx]
            first_hit = np.searchsorted(self.keys, low_key)
            n_hits = np.searchsorted(self.keys, low_key + size[probe_idx]) - first_hit
            hits = _concat_ranges(first_hit, n_hits)
            bins = (
                np.repeat((np.cumsum(size) - size - low)[probe_idx], n_hits)
                + self.holder[hits]
            )
            products = (
                np.repeat(self.weight[weight_idx], n_hits) * self.held_weight[hits]
            )
            scores = np.bincount(bins, products, minlength=size.sum())
            yield np.repeat(probe, size), self.entries[
                _concat_ranges(low, size)
            ], scores

    def _elements(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the rows' weights, and each weight's index into `rows`."""
        length = self.length[rows]
        return _concat_ranges(self.start[rows], length), np.repeat(
            np.arange(len(rows)), length
        )

    @staticmethod
    def _level(cell: np.ndarray, reach: np.ndarray) -> np.ndarray:
        return cell * 2**32 + ((2 - reach) * 2**30).astype(np.int64)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
