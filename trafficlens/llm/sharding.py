"""Split a table into shards of limited size by extendible hashing.

A directory is indexed by the leading bits of each key's hash. A bucket that
holds too many bytes is split on its next bit, all others stay whole, so hot
parts of the hash space get more bits than the rest. Rows whose keys are equal
cannot be told apart by any bit; if one key alone is too large, its rows fill
several pages of the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import free_name, read_documents, stage_table
from trafficlens.session import new_work_dir, small_side

SHARD_BYTES = 64 << 20
HASH_BITS = 63
# Bits that one pass over the sizes can split.
BITS_AT_ONCE = 12
# A directory of this many shards (some 40 bytes each) is still sent to every task.
DIRECTORY_MAX_ROWS = 2_000_000
# A key over the limit is dealt into parts of about so many pages.
PAGES_PER_PART = 16
# Rows of which at least so many fit a page are packed by their bytes.
ROWS_PER_PAGE = 64


def _prefix(bits: int) -> Column:
    """The first ``bits`` of the 63-bit hash."""
    return F.shiftrightunsigned("hash", HASH_BITS - bits)


def bucket_directory(sizes: DataFrame, limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """The buckets ``(depth, prefix, bucket_bytes)`` for ``sizes (hash, bytes)``.

    A pass sums the bytes below every prefix of the next bits at once and keeps
    the shortest prefixes that fit. Only hashes under prefixes that still do not
    fit go on to the next pass. A bucket that does not fit at full depth is one
    single hash.
    """
    found, rest, start = None, sizes, 0
    while True:
        end = min(HASH_BITS, start + BITS_AT_ONCE)
        cells = rest.groupBy(_prefix(end).alias("cell")).agg(F.sum("bytes").cast("decimal(38,0)").alias("bytes"))
        depths = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")
        sums = (
            cells.select("cell", "bytes", depths)
            .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {end} - depth)"))
            .groupBy("depth", "prefix")
            .agg(F.sum("bytes").cast("decimal(38,0)").alias("bucket_bytes"))
        )
        sums = stage_table(sums, "shard-directory")
        large = sums.where(F.col("bucket_bytes") > limit_bytes)
        parents = large.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        fits = sums.where(F.col("bucket_bytes") <= limit_bytes).withColumn("parent", F.shiftrightunsigned("prefix", 1))
        leaves = fits.join(parents, ["depth", "parent"], "left_semi")
        if start == 0:
            leaves = leaves.unionByName(fits.where("depth = 0"))
        leaves = leaves.select("depth", "prefix", "bucket_bytes")
        found = leaves if found is None else found.unionByName(leaves)
        unfit = large.where(F.col("depth") == end).select("depth", "prefix", "bucket_bytes")
        if end == HASH_BITS:
            return found.unionByName(unfit)
        if unfit.isEmpty():
            return found
        rest = rest.join(unfit.select("prefix"), _prefix(end) == F.col("prefix"), "left_semi")
        start = end


def assign_shards(rows: DataFrame, key: Column, n_bytes: Column, limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """All rows and columns, and a column ``shard`` (or ``shard_`` and so on, if taken).

    It holds ``id, depth, page, n_bytes, bucket_bytes``. The id is 'b' and the
    bucket's bits, followed by ``/page`` for a key that alone is over the limit. No
    shard is over the limit unless a single row is. A null key hashes like any
    value; a null size counts as 0. An empty table gives an empty result. The rows
    of a large key are dealt into parts of some pages each, so no task gets all of them.
    """
    hashed = rows.select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0"))), 1).alias("hash"),
        F.coalesce(n_bytes, F.lit(0)).cast("long").alias("bytes"),
    )
    directory = stage_table(bucket_directory(hashed.groupBy("hash").agg(F.sum("bytes").alias("bytes")), limit_bytes), "shard-directory")
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]  # at most 64 values
    candidates = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths or [0]])
    placed = hashed.withColumn("at", F.explode(candidates)).select("row", "hash", "bytes", "at.*")
    placed = placed.join(small_side(directory, DIRECTORY_MAX_ROWS), ["depth", "prefix"]).withColumn("page", F.lit(None).cast("string"))
    over = F.col("bucket_bytes") > limit_bytes
    if not directory.where(over).isEmpty():
        placed = placed.where(~over).unionByName(_with_pages(placed.where(over), limit_bytes))
    bits = F.concat(F.lit("b"), F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")))
    shard = F.struct(
        F.concat_ws("/", bits, "page").alias("id"), "depth", "page", F.col("bytes").alias("n_bytes"), F.col("bucket_bytes").cast("long").alias("bucket_bytes")
    )
    return placed.select("row.*", shard.alias(free_name(rows, "shard")))


def _with_pages(placed: DataFrame, limit_bytes: int) -> DataFrame:
    """Deal the rows of single hashes over the limit into pages that fit.

    Small rows fill a page by their running total of bytes, which leaves room for
    one more such row. Of larger ones, as many share a page as fit at their size.
    """
    part = F.floor(F.rand(7) * F.ceil(F.col("bucket_bytes") / (limit_bytes * PAGES_PER_PART)))
    room = limit_bytes // ROWS_PER_PAGE
    small = F.col("bytes") <= room
    placed = placed.withColumn("part", part).withColumn("fit", F.when(small, 0).otherwise(F.greatest(F.lit(1), F.floor(limit_bytes / F.greatest("bytes", F.lit(1))))))
    so_far = Window.partitionBy("hash", "part", "fit").orderBy("bytes").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum(F.when(small, F.col("bytes")).otherwise(1)).over(so_far), F.lit(0))
    number = F.floor(filled / F.when(small, max(1, limit_bytes - room)).otherwise(F.col("fit")))
    return placed.withColumn("page", F.concat_ws("-", F.hex("hash"), "fit", "part", number)).drop("part", "fit")


def write_shards(rows: DataFrame, key: Column, n_bytes: Column, path: str, limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the rows in one folder for each shard, ``shard_id=<id>``, and return the table.

    A filter on ``shard_id`` reads the files of that shard only.
    """
    assigned = assign_shards(rows, key, n_bytes, limit_bytes)
    held, name = assigned.columns[-1], free_name(rows, "shard_id")
    assigned = assigned.withColumn(name, F.col(f"`{held}`.id"))
    assigned.repartition(name).write.option("compression", "zstd").partitionBy(name).parquet(path)
    return rows.sparkSession.read.schema(assigned.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in shards of at most 64 MB of text, and return the shard of each."""
    documents = read_documents(spark, data_dir)
    table = write_shards(documents, documents["doc_id"], F.octet_length("text"), new_work_dir(spark, "shards"))
    return table.select("doc_id", "shard.n_bytes", "shard_id", "shard.depth", "shard.page", "shard.bucket_bytes")
