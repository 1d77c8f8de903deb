import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from varve.llm import queries
from varve.llm.bin_plan import (
    SlotRange,
    best_fit_decreasing,
    fix_dominating_sets,
    plan_slots,
)
from varve.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from varve.llm.tokens import get_tokenizer_path

CAPACITY = 20
LENGTHS = st.lists(st.integers(1, CAPACITY), max_size=9)


def count_by_length(lengths: list[int]) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_plan_to_sequences(plan: list[SlotRange]) -> list[list[int]]:
    sequences = defaultdict(list)
    for slots in plan:
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert slots.offset == sum(sequences[sequence_id])
            sequences[sequence_id] += [slots.length] * slots.per_sequence
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@cache
def fewest_sequences(lengths: tuple[int, ...], room: int = 0) -> int:
    """Return the minimum number of sequences needed, by brute force over all chunk orderings."""
    candidates = {
        (length, lengths[:index] + lengths[index + 1 :])
        for index, length in enumerate(lengths)
    }
    counts = (
        (
            fewest_sequences(remaining, room - length)
            if length <= room
            else 1 + fewest_sequences(remaining, CAPACITY - length)
        )
        for length, remaining in candidates
    )
    return min(counts, default=0)


@settings(deadline=None, database=None, max_examples=400)
@given(LENGTHS)
def test_fixing_dominating_sets_preserves_optimal_sequence_count(lengths):
    _, num_fixed, remaining_counts = fix_dominating_sets(count_by_length(lengths))
    remaining_lengths = tuple(
        np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    )
    assert num_fixed + fewest_sequences(remaining_lengths) == fewest_sequences(
        tuple(sorted(lengths))
    )


@pytest.mark.parametrize(
    ("lengths", "fixed"),
    [
        ([19, 2], [[19], [2]]),
        ([12, 8, 1, 1, 1, 1], [[12, 8]]),
        ([10, 6, 4, 4], [[10, 6, 4], [4]]),
        ([9, 3, 3, 3], []),
    ],
)
def test_sets_of_up_to_three_chunks_are_fixed_only_if_provably_dominant(lengths, fixed):
    assert (
        expand_plan_to_sequences(fix_dominating_sets(count_by_length(lengths))[0])
        == fixed
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_batched_best_fit_matches_naive_best_fit_decreasing(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= CAPACITY]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    assert sorted(
        map(
            sum, expand_plan_to_sequences(best_fit_decreasing(count_by_length(lengths)))
        )
    ) == sorted(loads)
    sequences = expand_plan_to_sequences(plan_slots(Counter(lengths), CAPACITY))
    assert sorted(sum(sequences, [])) == sorted(lengths) and all(
        0 < sum(sequence) <= CAPACITY for sequence in sequences
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**11) // (length + 50) for length in range(1, 2049)
    }
    plan = plan_slots(counts, 2048)
    assert len(plan) < 50_000 and sum(
        slots.sequences * slots.per_sequence for slots in plan
    ) == sum(counts.values())


def test_sequences_contain_every_input_token_exactly_once(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            np.array(ids[start : start + 64], "<u4").tobytes(),
        )
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [0]]
        for start in range(0, len(ids), 64)
    ]
    packed_df = pack_pieces(
        tokenize_and_chunk(create_documents_df(spark, rows), path, 64, 0), 64
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(len(row.ids) for row in sequences.values()) == 4 * 64
    assert len(sequences) <= sum(chunk.length for chunk in chunks) // 64 + 2
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in accumulate(sequence.lengths, initial=0)
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    chunks_df = create_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(n, 0, 7 if n % 2 else n % 19 + 1) for n in range(200)],
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), CAPACITY)
    assert (
        packed_df.where("key = 'mine' AND number = 'mine' AND row = 'mine'").count()
        == 200
    )
    assert_rows(
        packed_df.select(*chunks_df.columns, "sequence_id", "offset"),
        pack_pieces(chunks_df.repartition(3), CAPACITY),
    )


def test_empty_input_yields_no_sequences_and_oversized_chunk_raises(spark):
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, []),
        get_tokenizer_path(queries.PACKING_TOKENIZER),
        8,
        0,
    )
    assert assemble_sequences(pack_pieces(chunks_df, 8)).count() == 0
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_slots({9: 1}, 8)


def test_query_packing_efficiency_exceeds_99_percent(spark, samples):
    packed_pdf = queries.packed_pieces(spark, f"{samples}/sf0.01").toPandas()
    assert (
        packed_pdf.length.sum()
        > 0.99 * queries.SEQUENCE_TOKENS * packed_pdf.sequence_id.nunique()
    )
