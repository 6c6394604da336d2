"""netwise: bed-net campaign planning, organisation-hierarchy and account
provisioning jobs expressed as Spark DataFrame operators.

Sub-packages:

* ``sources``   - declared table schemas, readers and writers (reports,
  partitioned lists, ledgers, outboxes, merged tables).
* ``functions`` - Column expressions: text cleaning, count parsing, the
  net-allocation brackets, JSON error extraction.
* ``operators`` - reusable DataFrame operators: latest-row selection,
  hierarchy traversal, fuzzy matching, username allocation, response
  classification.
* ``plans``     - the jobs themselves; each ``name(spark, source_dir)``
  function reads the tables it needs and returns its result DataFrame.
* ``streaming`` - Structured Streaming versions of the registration jobs.
"""

__version__ = "0.1.0"
