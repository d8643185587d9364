"""cadenza: Spark jobs for a music academy's enrolment data and API access log.

The library loads the academy's related tables with declared types, checks their
integrity (required columns, length limits, keys, references) as distributed
jobs, audits the API request log against the token and role rules in batch or as
a stream, and reports on enrolment, occupancy, fees and ages.

Sub-packages:

- ``cadenza.sources``: reading staged tables with declared schemas, JDBC copies.
- ``cadenza.functions``: column expressions (dates, labels, money, tokens, bodies).
- ``cadenza.operators``: reusable DataFrame operators (integrity rules, serial ids,
  connected components, sessions, sampling, label variants).
- ``cadenza.plans``: the named jobs, each a function of ``(spark, root)``.
- ``cadenza.streaming``: Structured Streaming versions of the audit and loads.
"""

__version__ = "0.1.0"
