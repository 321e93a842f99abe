"""Marketing and subscription analytics on Spark.

Raw user, visit, conversion, email and campaign tables are cleaned into staged
models, unified into an email event log, and turned into five analysis-ready
marts plus data-quality reports, all as DataFrame jobs.
"""

__version__ = "0.1.0"
