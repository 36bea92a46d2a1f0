"""Tables kept between the steps of an operator, and joins that hot groups cannot slow.

Intermediate tables are Parquet in the folder that `spark.checkpoint.dir` names, which
driver and executors share, so a lost executor costs at most its running tasks.
`release_stored` removes what this process stored; call it once results are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, warehouse_root

HOT_GROUP_ROWS = 1000
SALTS = 64

#: Spark's switch for deleting a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stored: dict[str, DataFrame] = {}


def stored(frame: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write `frame` to the shared folder once and return a DataFrame that reads it.

    free_shuffles: delete the shuffle files behind it at once, not when Spark next clears up.
    """
    spark = frame.sparkSession
    root = checkpoint_root(spark, f"{warehouse_root(spark)}/intermediate")
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        _stored[path] = frame
        frame.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.set(FREE_SHUFFLES, before)
    _stored[path] = spark.read.schema(frame.schema).parquet(path)
    return _stored[path]


def _delete(spark: SparkSession, path: str) -> None:
    del _stored[path]
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(hadoop).delete(path, True)


def release(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned and that nothing will read again."""
    for path in [p for p, own in _stored.items() if any(own is t for t in tables)]:
        _delete(tables[0].sparkSession, path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the frame that `make` returns, then delete the tables that were stored on the way."""
    before = set(_stored)
    result = stored(make(), name)
    for path in [p for p, own in _stored.items() if p not in before and own is not result]:
        _delete(result.sparkSession, path)
    return result


def release_stored(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has stored so far."""
    for path in list(_stored):
        _delete(spark, path)


def free_names(frame: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of `frame` has it."""
    taken = {c.lower() for c in frame.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def attach_groups(members: DataFrame, groups: DataFrame, key: list[str], size: str, spread_by: str) -> DataFrame:
    """Inner-join each member row with the row of its group.

    Groups of more than HOT_GROUP_ROWS members are joined on the key and a salt drawn
    from `spread_by`, so that the members of one large group go to many tasks. Such
    groups are at most 1 in HOT_GROUP_ROWS of the member rows, so repeating each of them
    SALTS times stays small.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")
    members = members.withColumn("_salt", salt)
    hot = groups.where(F.col(size) > HOT_GROUP_ROWS).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    from_hot = members.join(hot, [*key, "_salt"])
    from_rest = members.join(hot.select(*key, "_salt"), [*key, "_salt"], "left_anti").join(
        groups.where(F.col(size) <= HOT_GROUP_ROWS), key
    )
    return from_hot.unionByName(from_rest).drop("_salt")
