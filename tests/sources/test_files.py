import inspect

import pytest

from millrace.cli import JOBS
from millrace.errors import JobError
from millrace.plans.users.cleaning import publish_clean_users
from millrace.sources.parquet import read_table
from tests.support import data_files

OVERWRITTEN_OUTPUTS = {
    "result_path",
    "report_path",
    "rejects_path",
    "quarantine_path",
    "unreadable_path",
}

# These jobs only append table versions and never delete data.
APPEND_JOBS = {"load_trips", "publish_monthly_report", "backfill_articles"}

OUTPUTS = [
    pytest.param(job, output, id=f"{job.__name__}-{output}")
    for jobs in JOBS.values()
    for job in jobs.values()
    for output in inspect.signature(job).parameters
    if output in OVERWRITTEN_OUTPUTS and job.__name__ not in APPEND_JOBS
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory, odd_dir):
    """Create an input directory that is indistinguishable from a previous job's output."""
    input_dir = tmp_path_factory.mktemp("landing") / "raw users"
    read_table(spark, odd_dir, "shop_users").write.parquet(str(input_dir))
    input_dir.with_name("link").symlink_to(input_dir)
    return input_dir


@pytest.mark.parametrize(("job", "output"), OUTPUTS)
def test_job_cannot_overwrite_its_input(spark, tmp_path, raw, job, output):
    _spark_param, input_param, *other_params = inspect.signature(
        job
    ).parameters.values()
    kwargs = {
        param.name: tmp_path / param.name
        for param in other_params
        if param.default is param.empty
    }
    files_before = data_files(raw)
    with pytest.raises(JobError, match=f"holds the job's {input_param.name}"):
        job(spark, raw, **kwargs | {output: raw})
    assert data_files(raw) == files_before and not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "spelling",
    ["file:{}/raw users/", "{}/link", "{}/raw*/*.parquet", "{}/x/../raw users"],
)
def test_overwrite_check_detects_equivalent_input_paths(spark, tmp_path, raw, spelling):
    with pytest.raises(JobError, match="holds the job's data_path"):
        publish_clean_users(spark, spelling.format(raw.parent), raw, tmp_path)


def test_rejects_overlapping_output_paths(spark, tmp_path, raw):
    with pytest.raises(JobError, match="holds the job's quarantine_path"):
        publish_clean_users(spark, raw, tmp_path, tmp_path / "quarantine")
