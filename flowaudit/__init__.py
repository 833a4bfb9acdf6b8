"""flowaudit: audit, profile, sample, prepare, cluster and score labelled flow tables on Spark.

Every operator takes and returns Spark DataFrames; column lists are parameters carried by a
:class:`flowaudit.spec.TableSpec`. Jobs that read the stored tables live in :mod:`flowaudit.plans`.
"""

from flowaudit.spec import FLOW_SPEC, TableSpec

__all__ = ["FLOW_SPEC", "TableSpec"]
