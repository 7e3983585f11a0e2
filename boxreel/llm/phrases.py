"""Count all frequent phrases in a corpus and rank them as collocations.

Each block of documents is stored as an FM-index over word ids. Each pass extends phrases by one word:
every index extends its intervals in both directions, the counts are summed across indexes, and
phrases that are not globally frequent are pruned. A globally frequent phrase is found even if it
occurs at most once per block. Counts are shuffled by phrase hash, and each frequent phrase is decoded
to text by just one of the blocks that contain it.
"""

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project, union_all
from boxreel.llm.arrays import (
    as_binary,
    ascii_lower,
    get_byte_buffer,
    changes,
    numbers,
    slice_by_size,
    mix64,
)
from boxreel.llm.blocks import (
    Blocks,
    Columns,
    Inbox,
    StoredBlocks,
    argsort_by_target,
    packet_schema,
    build_packets,
)
from boxreel.llm.documents import texts
from boxreel.llm.fm_index import SEPARATOR_ID, FmIndex, Phrases, burrows_wheeler
from boxreel.llm.scratch import settle
from boxreel.llm.shingles import hash_words
from boxreel.operators.joins import join_skewed
from boxreel.runtime import get_shuffle_partitions, create_small_table

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"

_BLOCK_BYTES, _PORTION_BYTES = 8 << 20, 256 << 10
_IS_STOP = np.isin(np.arange(256), [*PHRASE_DELIMITERS])
_IS_LETTER = ~np.isin(np.arange(256), [*PHRASE_DELIMITERS, *b" \t"])
# Status codes a shard returns for a phrase. The block chosen to emit the phrase gets its total count instead.
_RARE, _FREQUENT = 0, -1
_INDEX_SCHEMA = "target int, forward binary, backward binary, vocabulary binary, langs array<string>, totals array<bigint>"
# A pass emits three row types: counts of the next candidates, the intervals they extend, and frequent phrases.
_PASS_SCHEMA = f"""{packet_schema(key="bigint", n="int")}, length int, intervals binary,
    lang string, phrase string, n_words int, occurrences bigint"""


def _split(text: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize texts in chunks, yielding the words, whether a delimiter follows each, and per-text word counts."""
    for chunk in slice_by_size(numbers(pc.binary_length(text)) + 1, _PORTION_BYTES):
        data, offsets = get_byte_buffer(
            pc.binary_join_element_wise(text[chunk], b"", PHRASE_DELIMITERS[:1])
        )
        is_letter = _IS_LETTER.take(data)
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        delimiter_counts = np.bincount(
            starts.searchsorted(np.flatnonzero(_IS_STOP.take(data))),
            minlength=len(starts) + 1,
        )
        words = as_binary(ascii_lower(data[is_letter]), ends - starts)
        yield words, delimiter_counts[1:] > 0, np.diff(starts.searchsorted(offsets))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress values as int32 with zstd, byte-shuffling first because the high-order bytes compress well."""
    return pa.Codec("zstd", 1).compress(
        values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.ravel(), asbytes=True
    )


def _decompress_ints(stored: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.input_stream(stored.as_buffer(), "zstd").read(), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view(np.int32).ravel()


def _build_index(max_words: int, documents: pa.RecordBatch, block: Inbox) -> Columns:
    """Build and serialize a block's FM-index. Each (word, language) pair gets its own id."""
    words, ends_segment, word_counts = zip(*_split(documents["text"]))
    encoded_words = pc.dictionary_encode(pa.concat_arrays(words))
    encoded_langs = pc.dictionary_encode(documents["lang"])
    lang_ids = np.repeat(numbers(encoded_langs.indices), np.concatenate(word_counts))
    num_langs = len(encoded_langs.dictionary)
    ids, pairs = pd.factorize(
        numbers(encoded_words.indices).astype(np.int64) * num_langs + lang_ids,
        size_hint=1 << 16,
    )
    tokens = np.append(
        np.insert(
            ids.astype(np.int32) + 1,
            np.flatnonzero(np.concatenate(ends_segment)) + 1,
            SEPARATOR_ID,
        ),
        SEPARATOR_ID,
    )
    word_langs = pa.DictionaryArray.from_arrays(
        pairs % num_langs, encoded_langs.dictionary
    )
    vocabulary = pa.table(
        {"word": encoded_words.dictionary.take(pairs // num_langs), "lang": word_langs}
    )
    buffer = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, vocabulary.schema, options=options) as writer:
        writer.write(vocabulary)
    return {
        "target": [block.number],
        "forward": [_compress_ints(burrows_wheeler(tokens, max_words - 1))],
        "backward": [_compress_ints(burrows_wheeler(tokens[::-1], max_words - 1))],
        "vocabulary": [buffer.getvalue()],
        "langs": [encoded_langs.dictionary.to_pylist()],
        "totals": [np.bincount(lang_ids, minlength=num_langs)],
    }


class _PhraseSearch:
    """A block's FM-index and vocabulary, deserialized for one pass."""

    def __init__(self, stored: pa.StructScalar, inbox: Inbox):
        self._inbox = inbox
        self._index = FmIndex(
            _decompress_ints(stored["forward"]), _decompress_ints(stored["backward"])
        )
        reader = pa.ipc.open_stream(
            stored["vocabulary"].as_buffer(),
            options=pa.ipc.IpcReadOptions(use_threads=False),
        )
        self._words, self._langs = (
            column.combine_chunks() for column in reader.read_all().columns
        )

    def _word_keys(self, ids: np.ndarray) -> np.ndarray:
        """Return hashes of the given words, indexed by word id. Hashes are consistent across blocks."""
        used_ids = np.flatnonzero(np.bincount(ids.ravel()))
        keys = np.zeros(len(self._words) + 1, np.uint64)
        salts = np.array(
            [
                xxhash.xxh3_64_intdigest(name)
                for name in self._langs.dictionary.to_pylist()
            ],
            np.uint64,
        )
        hashes = np.concatenate(
            [
                salts[:0],
                *(chunk for chunk, _ in hash_words(self._words.take(used_ids - 1))),
            ]
        )
        keys[used_ids] = mix64(
            hashes + salts[numbers(self._langs.indices)[used_ids - 1]]
        )
        return keys

    def candidates(
        self, frequent: Phrases | None
    ) -> tuple[Phrases, np.ndarray, np.ndarray]:
        """Return candidate phrases one word longer than ``frequent``, with their hash keys and shards.

        The shard comes from a second hash, so the effective hash width grows with the number of shards.
        """
        extended = self._index.longer(frequent) if frequent else self._index.words()
        word_keys = self._word_keys((frequent or extended).words)
        keys = np.uint64(0)
        for ids in extended.words.T:
            prefix_keys = keys
            keys = mix64(keys + word_keys[ids])
        return (
            extended,
            keys.view(np.int64),
            self._inbox.owner_of((keys + prefix_keys).view(np.int64)),
        )

    def spelled(self, phrases: Phrases) -> Columns:
        words = [self._words.take(ids - 1) for ids in phrases.words.T]
        return {
            "lang": self._langs.take(phrases.words[:, 0] - 1).dictionary_decode(),
            "phrase": pc.binary_join_element_wise(*words, b" "),
            "n_words": np.full(len(phrases.counts), len(words)),
            "occurrences": phrases.counts,
        }


def _advance_search(
    max_words: int, stored: pa.StructScalar, inbox: Inbox
) -> Iterator[Columns]:
    """Restore saved intervals, apply new shard responses, then emit frequent phrases and the next candidates."""
    search = _PhraseSearch(stored, inbox)
    frequent = None
    if state := inbox.rows.select(["length", "intervals"]).drop_null():
        table = (
            _decompress_ints(state["intervals"][0])
            .astype(np.int64)
            .reshape(state["length"][0].as_py() + 3, -1)
        )
        frequent = Phrases(table[:-3].T, *table[-3:])
    for name in (
        name for name in inbox.rows.column_names if name.startswith("verdict")
    ):
        candidates, _, shards = search.candidates(frequent)
        responses = np.empty(len(shards), np.int64)
        responses[argsort_by_target(shards)] = numbers(inbox.open(name)[name])
        frequent = candidates.take(np.flatnonzero(responses != _RARE))
        yield search.spelled(
            candidates._replace(counts=responses).take(np.flatnonzero(responses > 0))
        )
    length = frequent.words.shape[1] if frequent else 0
    if length < max_words:
        candidates, keys, shards = search.candidates(frequent)
        yield build_packets(
            inbox.number, shards, key=keys, n=candidates.counts.astype(np.int32)
        )
    if 0 < length < max_words:
        intervals = _compress_ints(np.column_stack(frequent).T.ravel())
        yield {"target": [inbox.number], "length": [length], "intervals": [intervals]}


def _check_min_count(name: str, min_count: int, shard: Inbox) -> Columns:
    origins, keys, counts = map(numbers, shard.open("key", "n").columns)
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_first = changes(np.maximum.accumulate(codes))
    responses = np.where(
        totals < min_count, _RARE, np.where(is_first, totals, _FREQUENT)
    )
    return build_packets(shard.number, origins, **{name: responses})


def _with_extensions(counts: DataFrame) -> DataFrame:
    subphrase_exprs = {
        "left": "substring_index(phrase, ' ', 1 - n_words)",
        "right": "substring_index(phrase, ' ', n_words - 1)",
    }
    multiword = counts.where("n_words > 1")
    extensions = [
        project(multiword, "lang", "occurrences", phrase=expr, side=f"'{side}'")
        for side, expr in subphrase_exprs.items()
    ]
    return aggregate(
        union_all([counts, *extensions], allow_missing=True),
        ["lang", "phrase"],
        n_words="max(n_words)",
        occurrences="max(occurrences)",
        **{
            f"{side}_extensions": f"count_if(side = '{side}')"
            for side in subphrase_exprs
        },
        best_extension="max(IF(side IS NULL, 0, occurrences))",
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Find, per ``lang``, every ``phrase`` of 1 to ``max_words`` words with at least ``min_count`` ``occurrences``.

    Text is ASCII-lowercased, split into segments on ``PHRASE_DELIMITERS`` and into words on spaces and
    tabs. Overlapping occurrences all count. The output also has ``n_words``, ``lang_words`` (the language's
    total word count), ``left_extensions`` and ``right_extensions`` (the number of frequent one-word
    extensions on each side), and ``best_extension`` (the count of the most frequent one, or 0).
    ``block_bytes`` affects performance only, not the result.

    Null text is treated as empty and a null language as ``und``. Long texts are not truncated. Duplicate
    rows are each counted, ids and other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= min_count < 2**31 or max_words < 2:
        raise ValueError(
            "A phrase must occur at least once, and may have two words or more."
        )
    rows = derive(texts(docs, "lang"), lang=f"nvl(string(lang), '{UNKNOWN_LANGUAGE}')")
    blocks = Blocks(rows, block_bytes, least_bytes=block_bytes // 4)
    indexes = StoredBlocks(
        blocks, blocks.in_blocks(partial(_build_index, max_words), _INDEX_SCHEMA)
    )
    run_pass = partial(indexes.visit, partial(_advance_search, max_words), _PASS_SCHEMA)
    phrase_counts = []
    state = create_small_table(
        docs.sparkSession, [], "target int, length int, intervals binary"
    )
    pass_output = run_pass(state)
    for name in (f"verdict_{length}" for length in range(1, max_words + 1)):
        requests = pass_output.select("target", "origin", "key", "n").dropna()
        responses = blocks.in_shards(
            partial(_check_min_count, name, min_count),
            packet_schema(**{name: "bigint"}),
            requests,
        )
        if name == "verdict_1":
            # Bigrams are by far the largest candidate set, so checkpoint that pass's input rather than its output.
            state = state.unionByName(settle(responses), allowMissingColumns=True)
            pass_output = run_pass(state)
        else:
            pass_output = settle(
                run_pass(state.unionByName(responses, allowMissingColumns=True))
            )
            state = pass_output.select("target", "length", "intervals").dropna()
            phrase_counts.append(
                pass_output.select("lang", "phrase", "n_words", "occurrences").dropna()
            )
    phrase_stats = settle(_with_extensions(union_all(phrase_counts)))
    totals = indexes.rows.selectExpr("inline(arrays_zip(langs, totals)) AS (lang, n)")
    return join_skewed(
        phrase_stats, settle(aggregate(totals, ["lang"], lang_words="sum(n)")), ["lang"]
    )


def _top_n_per_language(scored: DataFrame, top_n: int) -> DataFrame:
    """Keep each language's top rows, ranking within salted partitions first to limit the final task's input."""
    order_by = "ORDER BY score DESC, a DESC, phrase"
    salt_expr = f"pmod(xxhash64(phrase), {get_shuffle_partitions(scored.sparkSession)})"
    for keys in (f"lang, {salt_expr}", "lang"):
        scored = derive(
            scored, rank=f"row_number() OVER (PARTITION BY {keys} {order_by})"
        ).where(f"rank <= {top_n}")
    return derive(scored, rank="bigint(rank)")


def rank_collocations(
    phrases: DataFrame, top_n: int = 2000, nested_percent: int = 100
) -> DataFrame:
    """Return each language's ``top_n`` multiword phrases from ``frequent_phrases``, ranked by association score.

    For a phrase that occurs ``a`` times among ``n`` words, a split into two parts that occur ``l`` and ``r``
    times scores 1000 * a * n / (l * r), computed exactly and rounded down. The phrase takes its
    lowest-scoring split, the first in case of a tie. ``rank`` orders by score descending, then ``a``
    descending, then the phrase's bytes. A phrase is excluded if a longer phrase containing it accounts
    for at least ``nested_percent`` percent of its occurrences.
    """
    candidates = phrases.where(
        f"n_words > 1 AND 100 * best_extension < {nested_percent} * occurrences"
    )
    splits = project(
        derive(candidates, cut="explode(sequence(1, n_words - 1))"),
        *("lang", "phrase", "cut"),
        a="occurrences",
        n="lang_words",
        l_part="substring_index(phrase, ' ', cut)",
        r_part="substring_index(phrase, ' ', cut - n_words)",
    )
    for side in "lr":
        part_counts = project(
            phrases, "lang", **{f"{side}_part": "phrase", side: "occurrences"}
        )
        splits = join_skewed(splits, part_counts, ["lang", f"{side}_part"])
    score_expr = "((1000 * a)::decimal(18) * n::decimal(18)) DIV (l::decimal(18) * r::decimal(18))"
    min_scores = aggregate(
        splits,
        ["lang", "phrase", "a", "n"],
        weakest=f"min(struct({score_expr} AS score, cut, l, r))",
    )
    ranked = _top_n_per_language(
        min_scores.select("*", "weakest.*").drop("weakest"), top_n
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
