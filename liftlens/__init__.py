"""Field-service analytics on Spark.

Service reports, their lookups and bridges, status and department rules, and
support mails are read as Spark DataFrames and turned into process KPIs,
status trends, ageing and lead times, forecasts, profiles and fault-code
reports. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
