"""Worked examples: small synthetic inputs for each domain and the expected job outputs.

Each module defines ``INPUTS`` keyed by table and ``EXPECTED`` keyed by job. The expected rows were
derived by hand from each job's requirements, independently of its code or SQL.
"""
