"""Generic distributed operators with no dependency on listings or areas.

Each operator stays parallel under data skew, where one key holds a large share of the rows.
"""
