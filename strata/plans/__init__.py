"""The warehouse's models and jobs: silver and gold models, load jobs, and named reports.

Each report in ``reports`` has a DuckDB statement of what it returns in ``sql/``.
"""
