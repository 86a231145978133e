"""tidemark: history keeping and change alerting for periodic data snapshots, on Spark.

The library turns full snapshots of reference data into type-2 slowly changing
dimensions, joins dated facts to the dimension versions valid on their dates, compares
each monthly metric with its previous period or a required minimum, and applies
size-dependent tolerances to produce a versioned alert report.  Monthly supervision of
securities-market firms is the worked configuration (see :mod:`tidemark.plans`).

Every operator is a function from DataFrames to a DataFrame; nothing collects table data
to the driver.
"""

from tidemark.schemas import END, FIRST_LOAD

__all__ = ["END", "FIRST_LOAD"]
