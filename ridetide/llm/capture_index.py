"""A two-level index from URLs to web archive records.

Each index line holds a reversed-host key and a record location. Lines are globally sorted and
stored in gzip blocks. Each shard has a sidecar file with a sparse block index, and the Parquet
table ``shards`` is the manifest of shards written by committed tasks. A lookup binary searches the
manifest and block indexes, then reads only the byte ranges of blocks that may contain the key.
"""

import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.kernels.blocks import Batches
from ridetide.llm.staging import write_table
from ridetide.sources.folder_tasks import open_folder
from ridetide.sources.storage import Location

BLOCK_LINES = 3000
GZIP_WBITS = zlib.MAX_WBITS + 16
LOCATION_SCHEMA = "key string, file string, offset bigint, length bigint"

_LOCATION_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_SHARD_SCHEMA = "first_key string, last_key string, file string"
_SCHEME_AND_USER_PATTERN = r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"
_URL_PATTERN = (
    rf"(?s)^\s*{_SCHEME_AND_USER_PATTERN}([^/?#]*?)(:\d*)?(/[^?#]*)?(\?[^#]*)?(#.*)?$"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``com,example,blog)/path?a=1&b=2``.

    Case, scheme, user info, ``www.``, default ports, the fragment and query parameter order are
    ignored. A null URL is treated as an empty string.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(
        F.sort_array(F.split(F.substr(query, F.lit(2)), "&")), "&"
    )
    key = F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(sorted_query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def write_index(
    locations_df: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Sort ``LOCATION_SCHEMA`` rows into a new index. A hot key may span many blocks and shards."""
    index_uri = Location(locations_df.sparkSession, index_dir).uri()

    def write_shard(batches: Batches) -> Batches:
        blocks = iter_chunks(iter_rows(batches), block_lines)
        if (first_block := next(blocks, None)) is None:
            return
        (fs, base_path), filename, block_index = (
            open_folder(index_uri),
            task_attempt_filename("cdx.gz"),
            [],
        )
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{filename}", None) as stream:
            for block in chain([first_block], blocks):
                lines = "".join(
                    f"{key} {json.dumps(location)}\n" for key, *location in block
                )
                compressed = zlib.compress(lines.encode(), wbits=GZIP_WBITS)
                block_index.append(
                    (block[0][0], block[-1][0], stream.tell(), len(compressed))
                )
                stream.write(compressed)
        with fs.open_output_stream(f"{base_path}/{filename}.json", None) as stream:
            stream.write(json.dumps(block_index).encode())
        manifest_entry = {
            "first_key": [block_index[0][0]],
            "last_key": [block_index[-1][1]],
            "file": [filename],
        }
        yield pa.record_batch(manifest_entry)

    sort_cols = ["key", "file", "offset"]
    partitioned_df = locations_df.select(*sort_cols, "length").repartitionByRange(
        *sort_cols
    )
    shards_df = partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        write_shard, _SHARD_SCHEMA
    )
    write_table(shards_df, f"{index_dir}/shards")


def lookup_urls(urls_df: DataFrame, index_dir: str) -> DataFrame:
    """Return one ``LOCATION_SCHEMA`` row per record whose key matches that of any ``url``."""
    key = url_key(F.col("url"))
    return _lookup_key_ranges(
        urls_df.select(key.alias("low"), key.alias("high")).distinct(), index_dir
    )


def lookup_hosts(hosts_df: DataFrame, index_dir: str) -> DataFrame:
    """Return one ``LOCATION_SCHEMA`` row per record under any ``host`` or its subdomains."""
    host_key = F.substring_index(url_key(F.col("host")), ")", 1)
    prefixes_df = hosts_df.select(
        host_key.alias("site"), F.explode(F.lit([")", ",", ":"])).alias("mark")
    )
    low = F.concat("site", "mark")
    ranges_df = prefixes_df.select(
        low.alias("low"), F.concat(low, F.lit(chr(0x10FFFF))).alias("high")
    )
    return _lookup_key_ranges(ranges_df.distinct(), index_dir).distinct()


def _lookup_key_ranges(ranges_df: DataFrame, index_dir: str) -> DataFrame:
    """Find the blocks overlapping each key range, then repartition by block to read each once."""
    spark = ranges_df.sparkSession
    index_uri = Location(spark, index_dir).uri()
    # Safe to collect: the manifest has one row per task that wrote the index.
    manifest_rows = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{index_dir}/shards").collect()
    )
    broadcast_shards = spark.sparkContext.broadcast(sorted(map(tuple, manifest_rows)))

    def find_blocks(batches: Batches) -> Batches:
        fs, base_path = open_folder(index_uri)

        @lru_cache(4)
        def load_block_index(filename: str) -> list:
            with fs.open_input_file(f"{base_path}/{filename}.json") as stream:
                return json.loads(stream.read())

        blocks = (
            {
                "file": filename,
                "offset": offset,
                "length": length,
                "low": low,
                "high": high,
            }
            for low, high in iter_rows(batches)
            for _, _, filename in _find_overlapping_spans(
                broadcast_shards.value, low, high
            )
            for _, _, offset, length in _find_overlapping_spans(
                load_block_index(filename), low, high
            )
        )
        yield from map(pa.RecordBatch.from_pylist, iter_chunks(blocks, BLOCK_LINES))

    def read_blocks(batches: Batches) -> Batches:
        fs, base_path = open_folder(index_uri)
        for (filename, offset, length), key_ranges in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            with fs.open_input_file(f"{base_path}/{filename}") as stream:
                text = zlib.decompress(
                    stream.read_at(length, offset), GZIP_WBITS
                ).decode()
            keys, locations = zip(
                *(line.split(" ", 1) for line in text.split("\n")[:-1])
            )
            yield locations_to_batch(
                (keys[i], *json.loads(locations[i]))
                for *_, low, high in key_ranges
                for i in range(bisect_left(keys, low), bisect_right(keys, high))
            )

    schema = "file string, offset bigint, length bigint, low string, high string"
    blocks_df = ranges_df.orderBy("low").mapInArrow(find_blocks, schema)
    blocks_df = blocks_df.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return blocks_df.mapInArrow(read_blocks, LOCATION_SCHEMA)


def _find_overlapping_spans(spans: list, low: str, high: str) -> list:
    """Search sorted ``(first_key, last_key, ...)`` spans for those overlapping ``[low, high]``."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_right(spans, high, key=itemgetter(0))]


def task_attempt_filename(extension: str) -> str:
    """Return a filename unique to this task attempt, so a retry never overwrites a file in use."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.{extension}"


def locations_to_batch(locations: Iterable[tuple]) -> pa.RecordBatch:
    """Convert tuples in ``LOCATION_SCHEMA`` column order to an Arrow record batch."""
    rows = [dict(zip(_LOCATION_ARROW_SCHEMA.names, location)) for location in locations]
    return pa.RecordBatch.from_pylist(rows, _LOCATION_ARROW_SCHEMA)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples, converting small slices to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(*batch.slice(start, 256).to_pydict().values())


def iter_chunks(items: Iterator, size: int) -> Iterator[list]:
    """Split an iterator into consecutive lists of up to ``size`` items."""
    return iter(lambda: list(islice(items, size)), [])
