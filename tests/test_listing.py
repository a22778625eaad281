"""Tests for file listing in a source directory with many subdirectories, using synthetic files."""

from tests.support.rows import CSV_HEADER, write_file
from tillcast.streaming.ingest import read_csv_stream


def test_file_listing_does_not_launch_one_task_per_directory(spark, tmp_path):
    for i in range(200):
        write_file(tmp_path / "in" / str(i) / "a.csv", CSV_HEADER)
    lines_df = read_csv_stream(spark, str(tmp_path / "in"), in_parts=True)
    writer = lines_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < 200
    )
