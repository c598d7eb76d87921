"""tidemill: order marts, data checks, nested-payload ingestion and call
classification, expressed as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- reading raw tables and files, and writing tables and exports.
* ``functions`` -- ``Column`` builders (surrogate keys, money, time, parsing).
* ``operators`` -- reusable DataFrame operators (checks, profiling, features,
  models, evaluation).
* ``plans``     -- the jobs built from them (order mart, inspections, weather,
  students, roster, sales calls).
* ``streaming`` -- the incremental weather ingest.
"""

__version__ = "0.1.0"
