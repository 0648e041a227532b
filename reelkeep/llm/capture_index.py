"""A two-level index for looking up a URL's archived captures with a few range reads.

Captures are sorted by a reversed-host key, which keeps a site's pages contiguous, and are stored
as JSON lines in independently compressed blocks. A sparse directory stores only each block's
first key, last key and byte range. A lookup binary-searches the directory, reads the candidate
blocks, and binary-searches those.

Each range partition has its own block file and directory, so a task loads only the directories
covering its keys. Only the part metadata, one row per partition, is collected to the driver.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    url_decode,
)

from reelkeep.llm.member_files import (
    GzipMemberWriter,
    Record,
    map_records,
    read_members,
)
from reelkeep.llm.warc import NO_URL, read_records
from reelkeep.operators.skew import lookup_join, spread
from reelkeep.session import get_shuffle_partitions
from reelkeep.storage.files import open_file, qualify
from reelkeep.storage.scratch import Scratch

# Captures the host, port, and path with query. Skips the scheme, user info, "www." and fragment.
_URL_PATTERN = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:[^/?#]*)?/?([^#]*)"
_UNESCAPED_PERCENT_PATTERN = "%(?![0-9A-Fa-f]{2})"
_LOCATION_SCHEMA = "key string, file string, offset long, length long"
_PART_SCHEMA = "first_key string, last_key string, blocks string, directory string"


def url_key(url: Column | str) -> Column:
    """Build a URL sort key: ``https://www.Example.com:443/a?b#c`` becomes ``com,example)/a?b``.

    Percent-encoding is decoded. Null and empty URLs use the key for ``about:blank``.
    """
    url_or_default = coalesce(nullif(url, lit("")), lit(NO_URL))
    parts = (regexp_extract(url_or_default, _URL_PATTERN, group) for group in (1, 2, 3))
    host, port, path = (
        url_decode(
            regexp_replace(
                replace(part, lit("+"), lit("%2B")), _UNESCAPED_PERCENT_PATTERN, "%25"
            )
        )
        for part in parts
    )
    reversed_host = array_join(reverse(split(lower(host), r"\.")), ",")
    return concat(
        reversed_host, regexp_replace(port, "^:(80|443)?$", ""), lit(")/"), path
    )


class CaptureIndex:
    """A URL index of archived captures, stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        parts_df = spark.read.schema(_PART_SCHEMA).parquet(
            f"{qualify(spark, folder)}/parts"
        )
        self._parts = sorted(map(tuple, parts_df.collect()))

    @classmethod
    def build(
        cls, captures_df: DataFrame, folder: str, block_lines: int = 1_000
    ) -> Self:
        """Build an index from the output of `write_archives` or `list_captures`.

        ``folder`` must not already contain an index. Every row is indexed, including duplicate and
        null URLs. Captures of a frequently fetched URL may span multiple blocks and parts.
        """
        spark = captures_df.sparkSession
        root = qualify(spark, folder)
        entries_df = captures_df.select(
            url_key("url").alias("key"), "file", "offset", "length"
        )
        partitioned_df = entries_df.repartitionByRange(
            get_shuffle_partitions(spark), *entries_df.columns
        )
        write_part = partial(
            _write_part, folder=f"{root}/blocks", block_lines=block_lines
        )
        parts_df = map_records(
            partitioned_df.sortWithinPartitions(*entries_df.columns),
            write_part,
            _PART_SCHEMA,
        )
        parts_df.write.parquet(f"{root}/parts")
        return cls(spark, root)

    def lookup(self, urls_df: DataFrame, by_prefix: bool = False) -> DataFrame:
        """Return ``key``, ``file``, ``offset`` and ``length`` for all captures of each ``url``.

        Input URLs are deduplicated by key. With ``by_prefix``, each URL's key is matched as a
        prefix, for example to find all pages of a site.
        """
        keys_df = urls_df.select(url_key("url").alias("key")).distinct()
        partitioned_df = keys_df.repartitionByRange(
            get_shuffle_partitions(urls_df.sparkSession), "key"
        )
        blocks_df = map_records(
            partitioned_df.sortWithinPartitions("key"),
            partial(_search_directories, parts=self._parts, by_prefix=by_prefix),
            _LOCATION_SCHEMA,
        )
        return map_records(
            spread(blocks_df, "file", "offset").sortWithinPartitions("file", "offset"),
            partial(_search_blocks, by_prefix=by_prefix),
            _LOCATION_SCHEMA,
        )

    def fetch(self, urls_df: DataFrame, by_prefix: bool = False) -> DataFrame:
        """Read the records matched by `lookup`, resolving revisits to their original payloads."""
        with Scratch(urls_df.sparkSession, "fetched") as scratch:
            records_df = scratch.save(read_records(self.lookup(urls_df, by_prefix)))
            is_response = col("record_type") == "response"
            revisits_df = records_df.filter(~is_response).drop("payload")
            originals_df = (
                read_records(
                    self.lookup(revisits_df.select(col("refers_to_url").alias("url")))
                )
                .filter(is_response)
                .select("stated_digest", "payload")
                .dropDuplicates(["stated_digest"])
            )
            resolved_df = lookup_join(
                revisits_df, originals_df, ["stated_digest"], "left"
            )
            return scratch.keep(records_df.filter(is_response).unionByName(resolved_df))


def _encode_json_lines(rows: Iterable[Iterable[object]]) -> bytes:
    return "".join(json.dumps(list(row)) + "\n" for row in rows).encode()


def _parse_json_lines(content: bytes) -> list[list]:
    return json.loads(b"[" + b",".join(content.splitlines()) + b"]")


def _write_part(
    entries: Iterator[Record], folder: str, block_lines: int
) -> Iterator[Record]:
    if not (block := list(islice(entries, block_lines))):
        return
    directory_entries = []
    with GzipMemberWriter(folder, ".cdx.gz") as block_writer:
        while block:
            byte_range = block_writer.append(
                _encode_json_lines(entry.values() for entry in block)
            )
            directory_entries.append((block[0]["key"], block[-1]["key"], *byte_range))
            block = list(islice(entries, block_lines))
    with GzipMemberWriter(folder, ".idx.gz") as directory_writer:
        directory_writer.append(_encode_json_lines(directory_entries))
    yield {
        "first_key": directory_entries[0][0],
        "last_key": directory_entries[-1][1],
        "blocks": block_writer.uri,
        "directory": directory_writer.uri,
    }


def _find_covering_rows(
    rows: Sequence[Sequence], key: str, by_prefix: bool, last: int = 1
) -> Sequence:
    """Binary-search sorted rows for those whose key range (field 0 to ``last``) may match."""
    truncate_key = itemgetter(slice(len(key) if by_prefix else None))
    low = bisect_left(rows, key, key=lambda row: truncate_key(row[last]))
    return rows[
        low : bisect_right(rows, key, lo=low, key=lambda row: truncate_key(row[0]))
    ]


def _search_directories(
    wanted: Iterable[Record], parts: Sequence[tuple], by_prefix: bool
) -> Iterator[Record]:
    @lru_cache(maxsize=2)
    def load_directory(uri: str) -> list[list]:
        with open_file(uri) as source:
            return _parse_json_lines(gzip.decompress(source.read()))

    for row in wanted:
        for _, _, blocks_uri, directory_uri in _find_covering_rows(
            parts, row["key"], by_prefix
        ):
            for _, _, offset, length in _find_covering_rows(
                load_directory(directory_uri), row["key"], by_prefix
            ):
                yield {
                    "key": row["key"],
                    "file": blocks_uri,
                    "offset": offset,
                    "length": length,
                }


def _search_blocks(wanted: Iterable[Record], by_prefix: bool) -> Iterator[Record]:
    parse_block = lru_cache(maxsize=1)(_parse_json_lines)
    for row, block in read_members(wanted):
        for entry in _find_covering_rows(
            parse_block(block), row["key"], by_prefix, last=0
        ):
            yield dict(zip(("key", "file", "offset", "length"), entry, strict=True))
