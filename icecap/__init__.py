"""icecap: fantasy-hockey scoring, player pools and lineup selection on Spark.

The package turns landed hockey feeds (play-by-play, box scores, schedules,
results) into per-game fantasy scores, keeps a stored history up to date,
matches contest salary files to projected rosters and recent form, reports
data-quality problems, and picks the best lineup for every goalie of every
slate in one distributed job.

Modules:

* ``functions`` - column expressions (name spelling, scoring formulas,
  position flags, name keys, page dates).
* ``sources``   - readers and writers: feed tables, salary files, HTML
  element extraction, the stored history.
* ``operators`` - DataFrame-to-DataFrame steps grouped by subject.
* ``plans``     - whole jobs built from the operators (scoring load,
  incremental ingest, slate job).
* ``streaming`` - the file-stream variant of the ingest.
* ``jobs``      - one callable per named query, taking (spark, data_dir).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The executor-side steps (page parsing, the lineup solver) are functions of
# this package. Pickling them by value ships their code with each task, so
# executors need no installed copy of the package and no shared path to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
