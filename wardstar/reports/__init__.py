"""Reports on volume, coding, readmissions and revenue.

Four reports have two variants: ``oltp_*`` reads the source tables and ``star_*`` the warehouse.
The variants define their metrics differently, so results may differ; see each docstring. String
comparisons are always exact, and nulls form their own group.
"""
