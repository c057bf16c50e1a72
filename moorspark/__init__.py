"""Spark jobs that turn moored particle-camera downloads into analysis-ready samples.

The package works on tables, for many deployments ("projects") at once:

* ``sources``   parse delivered logs, configuration files and image archives into rows;
* ``operators`` ingest downloads, migrate log headers, group sequences by settings,
  re-sample frames into fixed time buckets, match images and describe samples;
* ``sinks``     write merged logs, images, metadata files and tables with exact names;
* ``plans``     compose the operators into the whole re-sampling and batch jobs;
* ``streaming`` keep the same results current while deliveries stream in.

Every function takes and returns DataFrames; only ``sources`` and ``sinks`` touch storage.
"""

import sys

from pyspark import cloudpickle

from moorspark.tables import Tables, load_tables

# Functions that run in Python workers (archive reading, file writers, value formatting) are
# shipped with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Tables", "load_tables"]
