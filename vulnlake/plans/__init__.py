"""The jobs and reports, by subject.

Each *query* is a function of a session and a data folder that returns a DataFrame. Queries that
store something also take an ``output`` folder, by default a new one in the shared folder.
"""
