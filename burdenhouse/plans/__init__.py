"""The batch jobs and queries.

A function named after a query takes a session and the folder of the input tables. The
`.sql` file of that name beside it states the same result in plain SQL, for the tests.
"""
