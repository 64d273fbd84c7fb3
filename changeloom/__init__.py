"""changeloom: change capture, churn scoring and cluster monitoring as Spark jobs.

Every operator takes and returns DataFrames. Nothing here runs its own engine:
decoding is ``from_json``, capture is a full outer join, scoring is an MLlib
pipeline, alerting is grouping and windows over an evaluation grid.
"""

__version__ = "0.1.0"
