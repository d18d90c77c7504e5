"""What jobs need from the cluster: shared storage, reliable checkpoints and cores."""

from __future__ import annotations

import functools
import logging
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")
MapBatches = Callable[[DataFrame, Callable, str], DataFrame]

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8
MAX_TASKS_PER_CORE = 4


def is_local(master: str) -> bool:
    """Tell whether `master` runs all tasks in one process."""
    return master.split("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="marketloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Name an unused folder under the shared root."""
    return f"{get_shared_root(spark)}/marketloom/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """Return `out_dir`, or without one a `new_folder`, which is logged so that it can be found."""
    if not out_dir:
        out_dir = new_temp_path(spark, purpose)
        logging.getLogger(__name__).warning(
            "no out_dir was given; writing to %s", out_dir
        )
    return out_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into shared storage, where they outlive the loss of any executor."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster runs at a time."""
    return spark.sparkContext.defaultParallelism


def get_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, and at least one task per core.

    A count left at Spark's default is held to a few tasks per core, unless the cluster can grow.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return max(int(configured), get_core_count(spark))
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        partitions = min(partitions, MAX_TASKS_PER_CORE * get_core_count(spark))
    return max(partitions, get_core_count(spark))


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Shuffle by `keys`, or evenly without any, for a stage with much work per byte.

    Adaptive execution sizes stages by bytes, and would give such a stage too few tasks.
    """
    return rows.repartition(get_partition_count(rows.sparkSession), *keys)


def repartition_to_parallelism(scan: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than there are cores; leave a larger one unshuffled."""
    wanted = get_core_count(scan.sparkSession)
    return scan.repartition(wanted) if scan.rdd.getNumPartitions() < wanted else scan


@contextmanager
def broadcasting(spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Share `value` with all tasks until the block ends, and then free every copy of it."""
    shared = spark.sparkContext.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


@contextmanager
def shipping(spark: SparkSession) -> Iterator[MapBatches]:
    """Yield a ``mapInArrow`` for functions that carry a model with them.

    They travel as broadcasts; inside the plan, the optimiser would hash them many times. These end
    with the block, so collect or checkpoint within it whatever has been mapped.
    """
    with ExitStack() as shipments:

        def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
            shipped = shipments.enter_context(
                broadcasting(spark, cloudpickle.dumps(function))
            )
            return rows.mapInArrow(
                lambda batches: pickle.loads(shipped.value)(batches), schema
            )

        yield map_batches


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Submit independent Spark actions together and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [job.result() for job in running]


def computed_once(compute: Callable[[Any], T]) -> property:
    """Cache a property, making `concurrently` running users wait for one job, not each run it."""
    name = compute.__name__

    @functools.wraps(compute)
    def get(owner: Any) -> T:
        with vars(owner).setdefault(f"{name}_lock", threading.Lock()):
            if name not in vars(owner):
                vars(owner)[name] = compute(owner)
        return vars(owner)[name]

    return property(get)
