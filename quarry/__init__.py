"""quarry: applied data-science jobs as Spark DataFrame programs.

The package is organised by what the code does:

* ``sources``    readers and writers (Parquet tables, CSV, JSON, XML, text, JDBC)
* ``functions``  column expressions (parsing, text clean-up, statistical functions)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      complete jobs over the project's tables, one function per job
* ``streaming``  Structured Streaming jobs over arriving data
"""

from quarry.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
