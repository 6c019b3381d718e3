"""civicflow: Spark DataFrame jobs for geotagged civic-issue reports.

Residents report potholes, burst pipes, flooding and illegal dumping with a
photo and a location.  This package holds the data work behind such a
service as Spark jobs: typed scans, intake and validation, radius and text
search, dashboards, lifecycle changes on report snapshots, verification
from detector boxes and language-model replies, retention, and monitoring
of the service's request logs and metric samples.

Layout:

* ``sources``    typed readers and writers of the stored tables
* ``functions``  Column-level helpers (geo distance, byte truncation, ...)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs that read a folder of tables and run operators
* ``streaming``  Structured Streaming versions of the continuous jobs
"""

from civicflow.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
