"""Preflight checks that executors can access the lake and the data sources."""

import uuid

from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from vaxlake.ingestion.catalog import probe_urls
from vaxlake.sources.files import store_files
from vaxlake.sources.lake import STAGING_DIR, Lake
from vaxlake.sources.tables import create_literal_table
from vaxlake.sources.web import WebClient


def check_setup(lake: Lake, web: WebClient) -> DataFrame:
    """Check access to the lake and each source, returning `location`, `passed` and `detail` rows.

    The requests and the test write run on executors, whose network access and credentials may
    differ from those of the machine that submits the job.
    """
    probe_file = create_literal_table(
        lake.spark, [("probe", b"probe")], "object_key string, payload binary"
    )
    with (lake.root / STAGING_DIR).working_child(
        f"check-{uuid.uuid4().hex}"
    ) as temp_dir:
        try:
            error = store_files(probe_file, temp_dir, temp_dir).first().store_error
        except PythonException as exc:
            error = str(exc).strip().splitlines()[-1]
        if error is None and not (temp_dir / "probe").exists():
            error = "executors write to a file system of their own"
    schema = "location string, passed boolean, detail string"
    storage_check = create_literal_table(
        lake.spark, [(lake.root.uri, error is None, error or "ok")], schema
    )

    urls = [(web.endpoints.portal,), (web.endpoints.statistics,)]
    responses = probe_urls(web, create_literal_table(lake.spark, urls, "url string"))
    detail = concat_ws(" ", "outcome", "status")
    return storage_check.union(responses.select("url", col("outcome") == "ok", detail))
