"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each partition."""

import base64
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from smeltery.llm.tasks import map_texts
from smeltery.llm.vocabularies import read_vocabulary
from smeltery.llm.words import to_list_array, sizes_to_offsets, split_at_offsets

# GPT-2 pre-tokenization pattern, which splits text into words before BPE merges are applied.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Token ids are packed as little-endian uint32, the format that training jobs read.
ID_TYPE = np.dtype("<u4")

# Letters and digits added in Unicode 17 and 18. The regex module recognizes them, but tiktoken
# uses Unicode 16 and splits them as symbols.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF
    18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHARACTER = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)

# Each merge takes one iteration of the recursive CTE, so long words are encoded in windows.
_WINDOW_BYTES = 96
_WINDOW_STEP = 64
_BYTES_PER_QUERY = 1 << 17
_TOKENS_PER_QUERY = 1 << 16
_TOKENS_PER_GROUP = 1 << 10
_WORD_CACHE_SIZE = 500_000

_MERGE_WORDS_SQL = """
WITH RECURSIVE state (word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM symbols
    UNION ALL (
        WITH open AS (SELECT * FROM state WHERE NOT settled),
        best AS (
            -- The least of these numbers is the pair of lowest rank, and then the leftmost.
            SELECT word, min(merged::BIGINT << 40 | (start::BIGINT << 20) | stop) AS pair
            FROM open JOIN merges USING (token, next_token)
            GROUP BY word
        ),
        chosen AS (
            SELECT word, (pair >> 40)::INTEGER AS merged,
                (pair >> 20 & 1048575)::INTEGER AS first, (pair & 1048575)::INTEGER AS second
            FROM best
        )
        -- The pair's first row goes, its second becomes the merged token, and the row before
        -- them learns of its new neighbour.
        SELECT word, if(start = second, first, start), stop, if(start = second, merged, token),
            if(stop = first, merged, next_token), merged IS NULL
        FROM open LEFT JOIN chosen USING (word)
        WHERE start IS DISTINCT FROM first
    )
)
SELECT word, token FROM state WHERE settled ORDER BY start
"""

# A word in the vocabulary maps directly to its token, even if BPE merges would not produce it.
_RESET_CACHE_SQL = (
    "CREATE OR REPLACE TABLE known AS SELECT unhex(hex) AS word, ids FROM vocabulary"
)
_LOOKUP_CACHE_SQL = "SELECT place, ids FROM known JOIN words USING (word)"

_DECODE_TOKENS_SQL = """
SELECT part, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS tokens
FROM tokens JOIN vocabulary USING (token)
GROUP BY part
ORDER BY part
"""


class Codec:
    """BPE encoder and decoder for a vocabulary of ranked byte strings. Ranks are the token ids.

    Each process opens its own in-memory DuckDB database, which stores the vocabulary, the merge
    table and a cache of encoded words more compactly than Python objects would.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        merges = [
            (ranks[piece[:split_at]], ranks[piece[split_at:]], rank)
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ranks and piece[split_at:] in ranks
        ]
        merge_columns = np.array(merges, np.int32).reshape(-1, 3).T
        tokens = np.array(list(ranks.values()), np.int32)
        vocabulary = {
            "token": tokens,
            "hex": [piece.hex() for piece in ranks],
            "ids": [
                rank.to_bytes(ID_TYPE.itemsize, "little") for rank in ranks.values()
            ],
        }
        self._tables = {
            "merges": pa.table(list(merge_columns), ["token", "next_token", "merged"]),
            "vocabulary": pa.table(vocabulary),
        }
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._lengths = np.zeros(tokens.max() + 1, np.int32)
        self._lengths[tokens] = [len(piece) for piece in ranks]
        self._pattern = regex.compile(pattern)
        self._remembered = 0

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for table_name, table in self._tables.items():
            connection.from_arrow(table).create(table_name)
        connection.execute(_RESET_CACHE_SQL)
        return connection

    def _query(
        self, statement: str, view_name: str, columns: Mapping[str, Sequence]
    ) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()

    def _merge(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """Apply BPE merges to short words in batches and yield each word's packed token ids."""
        offsets = sizes_to_offsets([len(word) for word in words])
        start = 0
        while start < len(words):
            end = (
                np.searchsorted(offsets, offsets[start] + _BYTES_PER_QUERY, "right") - 1
            )
            end = max(end, start + 1)
            batch_offsets = offsets[start : end + 1] - offsets[start]
            tokens = self._byte_tokens[
                np.frombuffer(b"".join(words[start:end]), np.uint8)
            ]
            next_tokens = np.roll(tokens, -1)
            next_tokens[batch_offsets[1:] - 1] = -1
            symbols = {
                "word": np.repeat(
                    np.arange(end - start, dtype=np.int32), np.diff(batch_offsets)
                ),
                "start": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
                "next_token": next_tokens,
            }
            merged = self._query(_MERGE_WORDS_SQL, "symbols", symbols)
            packed_ids = merged["token"].to_numpy().astype(ID_TYPE).tobytes()
            id_offsets = np.searchsorted(
                merged["word"].to_numpy(), np.arange(end - start + 1)
            )
            yield from split_at_offsets(
                packed_ids, id_offsets * ID_TYPE.itemsize
            ).to_numpy(False)
            start = end

    def _merge_long(self, word: bytes) -> bytes:
        """Return a long word's packed token ids by splicing the encodings of overlapping windows.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every
        adjacent pair. Two encodings can therefore be spliced wherever they have the same token at
        the same offset. A window with no such token is retried from an earlier token boundary.
        """
        window_starts = range(0, len(word) - _WINDOW_BYTES + _WINDOW_STEP, _WINDOW_STEP)
        windows = list({word[start : start + _WINDOW_BYTES] for start in window_starts})
        ids_by_window = dict(zip(windows, self._merge(windows)))
        token_by_pos: dict[int, int] = {}
        for start in window_starts:
            end, lookback = start + _WINDOW_BYTES, 1
            while True:
                if (window := word[start:end]) not in ids_by_window:
                    (ids_by_window[window],) = self._merge([window])
                ids = np.frombuffer(ids_by_window[window], ID_TYPE)
                tokens = list(
                    zip(
                        (start + sizes_to_offsets(self._lengths[ids])).tolist(),
                        ids.tolist(),
                    )
                )
                splice_points = (
                    pos
                    for pos, token in tokens
                    if pos == 0 or token_by_pos.get(pos) == token
                )
                if (splice_pos := next(splice_points, None)) is not None:
                    break
                start = next(
                    (pos for pos in reversed(token_by_pos) if pos <= start - lookback),
                    0,
                )
                lookback *= 4
            while token_by_pos and next(reversed(token_by_pos)) >= splice_pos:
                token_by_pos.popitem()
            token_by_pos.update(token for token in tokens if token[0] >= splice_pos)
        return np.fromiter(token_by_pos.values(), ID_TYPE).tobytes()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct words, encoding only cache misses."""
        if self._remembered > _WORD_CACHE_SIZE:
            self._database.execute(_RESET_CACHE_SQL)
            self._remembered = 0
        cache_hits = self._query(
            _LOOKUP_CACHE_SQL, "words", {"word": words, "place": np.arange(len(words))}
        )
        hit_indices = cache_hits["place"].to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_long = pc.binary_length(words).to_numpy()[miss_indices] > _WINDOW_BYTES
        short_words = words.take(miss_indices[~is_long])
        long_words = words.take(miss_indices[is_long])
        short_ids = pa.array(self._merge(short_words.to_numpy(False)), pa.binary())
        self._database.from_arrow(
            pa.table({"word": short_words, "ids": short_ids})
        ).insert_into("known")
        self._remembered += len(short_words)
        long_ids = pa.array(map(self._merge_long, long_words.to_pylist()), pa.binary())
        indices = np.concatenate(
            [hit_indices, miss_indices[~is_long], miss_indices[is_long]]
        )
        return pa.concat_arrays([*cache_hits["ids"].chunks, short_ids, long_ids]).take(
            np.argsort(indices)
        )

    def _split(self, texts: Sequence[str]) -> Iterator[list[str]]:
        recent_char_mask = pc.match_substring_regex(
            pa.array(texts, pa.string()), _RECENT_CHARACTER.pattern
        )
        for text, has_recent_char in zip(texts, recent_char_mask.to_pylist()):
            if has_recent_char:
                matches = self._pattern.finditer(_RECENT_CHARACTER.sub("\ufffd", text))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        word_arrays = [pa.array(words, pa.binary()) for words in self._split(texts)]
        words = (
            pa.chunked_array(word_arrays, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        ids_by_text = to_list_array(
            ids, sizes_to_offsets([len(array) for array in word_arrays])
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def decode(self, encoded: Sequence[bytes]) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        ids = np.frombuffer(b"".join(encoded), ID_TYPE).astype(np.int32)
        parts = []
        for start in range(0, len(ids), _TOKENS_PER_QUERY):
            tokens = ids[start : start + _TOKENS_PER_QUERY]
            positions = np.arange(len(tokens), dtype=np.int32)
            batch = {
                "part": positions // _TOKENS_PER_GROUP,
                "position": positions,
                "token": tokens,
            }
            decoded = self._query(_DECODE_TOKENS_SQL, "tokens", batch)
            if pc.sum(decoded["tokens"]).as_py() != len(tokens):
                raise ValueError("A token id is not in the vocabulary.")
            parts += decoded["bytes"].to_pylist()
        id_offsets = sizes_to_offsets(
            [len(packed_ids) // ID_TYPE.itemsize for packed_ids in encoded]
        )
        return split_at_offsets(
            b"".join(parts), sizes_to_offsets(self._lengths[ids])[id_offsets]
        )


def _broadcast_codec(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Broadcast:
    return spark.sparkContext.broadcast(
        Codec(read_vocabulary(spark, ranks_path), pattern)
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each document, returning the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    ``ranks_path`` is the path to a ``.tiktoken`` file. Each match of ``pattern``, which must have
    no capturing groups, is encoded independently. There are no special tokens. Ids are packed as
    little-endian unsigned 32-bit integers. ``decode_again`` adds the same ``decoded`` column as
    :func:`decode`, without a second Python worker.

    Requires no shuffle and runs in time linear in text or word length. Null or empty text
    produces no tokens. Duplicate rows are preserved.
    """
    codec = _broadcast_codec(docs.sparkSession, ranks_path, pattern)

    def encode_batch(texts: pa.Array) -> list:
        encoded = codec.value.encode(texts.to_pylist())
        columns = [[len(ids) // ID_TYPE.itemsize for ids in encoded], encoded]
        return [*columns, codec.value.decode(encoded)] if decode_again else columns

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return map_texts(docs, encode_batch, schema, keep)


def decode(
    encoded_df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes, returning the ``keep`` columns and ``decoded``.

    Null decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)

    def decode_batch(ids: pa.Array) -> list:
        return [codec.value.decode(ids.to_pylist())]

    packed_ids = coalesce("token_ids", lit(b""))
    return map_texts(encoded_df, decode_batch, "decoded binary", keep, text=packed_ids)
