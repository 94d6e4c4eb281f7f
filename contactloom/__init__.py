"""Contact-center analytics on PySpark.

Combines agent calls, bot sessions, post-call categories and support tickets into one interaction
table, and provides related reports, audits, catalog jobs, streams and models.
"""

__version__ = "0.1.0"
