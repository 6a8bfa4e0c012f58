"""valuekit: distributed cleaning, profiling and regression modelling of property assessments on Spark.

Operators take and return DataFrames and compose through ``df.transform``. Column names and constants
live in :class:`valuekit.spec.AssessmentSpec`; :data:`valuekit.spec.DEFAULT_SPEC` holds the values of the
municipal assessment roll this library was built around.
"""

from valuekit.spec import DEFAULT_SPEC, AssessmentSpec

__all__ = ["AssessmentSpec", "DEFAULT_SPEC"]
