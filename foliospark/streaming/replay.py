"""Replay of historical data through a streaming job, for backfills and restart testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.session import parallel_map
from foliospark.sources.feeds import read_input
from foliospark.streaming.job import StreamJob


def replay(job: StreamJob, folder: str, num_batches: int = 3) -> DataFrame:
    """Replay the job's inputs from `folder` in batches and return its output.

    The job stops after each batch and resumes from its checkpoint. Rows are assigned to batches
    by content hash, so corrections often arrive before the rows they correct.
    """
    spark = job.folder.spark

    def write_batch(name: str, batch_id: int) -> None:
        df = read_input(spark, folder, name)
        batch_df = df.filter(
            F.pmod(F.xxhash64(*df.columns), F.lit(num_batches)) == batch_id
        )
        (job.inbox / name / f"delivery-{batch_id}").write(batch_df)

    for batch_id in range(num_batches):
        parallel_map(spark, lambda name: write_batch(name, batch_id), job.inputs)
        job.start().awaitTermination()
    return job.read()
