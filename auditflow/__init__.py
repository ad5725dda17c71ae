"""auditflow: enrichment, ingestion and schema recovery of JSON audit logs on Spark.

The package turns raw queue messages (a binary JSON body plus attributes) into
enriched log entries and typed table rows, with a quarantine for everything
that cannot be used and a recovery path that extends the table schema by the
new fields rejected rows carry.

Layout:

* ``sources``   - readers and writers: message envelope, project listing,
  declared schema table, earlier insert failures, log and table sinks.
* ``functions`` - column-expression builders (JSON decoding, value kinds,
  label maps, timestamps) used by the operators.
* ``operators`` - DataFrame -> DataFrame steps: decode, label lookup and
  merge, conformance, document walks, schema inference and evolution,
  windows, de-duplication and log analytics.
* ``plans``     - batch jobs composed from the operators and the named
  queries over a folder of tables.
* ``streaming`` - the Structured Streaming versions of the jobs.
"""

from auditflow.session import apply_job_conf, build_session, shared_dir

__all__ = ["apply_job_conf", "build_session", "shared_dir"]
