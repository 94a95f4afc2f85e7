"""The shop's jobs and reports, organized by domain.

Modules contain up to three kinds of function:

- DataFrame transformations, which implement the business rules;
- jobs, which take a `Run` and write tables, reports and outboxes. A job that takes a `pull` loads the documents
  of one period; a job that takes a `landing` needs the current documents across all periods;
- queries in each domain's `queries` module, which take `(spark, data_dir)` and read a landing folder. If a
  corresponding job exists, they run it in a scratch warehouse and return its output.
"""
