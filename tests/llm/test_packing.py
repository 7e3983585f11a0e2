import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from boxreel.llm.packing import pack
from boxreel.llm.tokens import tokenize_documents, get_tokenizer_path
from boxreel.runtime import create_small_table
from tests.llm.corpus import make_documents, generate_text
from tests.support import sort_rows, collect_sorted_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_token_chunks(rows, tokenizer_name, chunk_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0 \x00'sΣİé.1😀語",
        "<|endoftext|>",
        "Word",
        "'ll",
        "?!",
        "É",
        "J\u030c",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)]
    rows += [
        (None, "no id"),
        (500, None),
        (501, "a " * 15),
        (501, "a " * 15),
        (502, "a " * 16),
        (503, generate_text(0, 9000)),
    ]
    chunks_df = tokenize_documents(
        make_documents(spark, rows), get_tokenizer_path(name), 16
    )
    assert collect_sorted_rows(chunks_df) == sort_rows(
        reference_token_chunks(rows, name, 16)
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(100, int(random.Random(n).lognormvariate(3, 0.8)) + 1)
            for n in range(3000)
        ],
        [51] * 300 + [1] * 9000,
        [34] * 1001,
        [50] + [26, 30, 33] * 200,
        [7, 3, 20],
    ],
    ids=[
        "skewed",
        "large gaps for tiny pieces",
        "all tied",
        "three to a sequence",
        "one sequence",
    ],
)
def test_packs_as_tightly_as_sequential_best_fit(spark, as_if_large, lengths):
    packed_df = pack(
        create_small_table(spark, [(length,) for length in lengths], "length int"), 100
    )
    assert collect_sorted_rows(packed_df, "length") == [
        (length,) for length in sorted(lengths)
    ]
    assert count_sequences(packed_df, 100) <= 1.01 * best_fit_decreasing(lengths, 100)
