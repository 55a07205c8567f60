"""Batch jobs that fill, maintain and export the warehouse.

Each takes the session and the landing folder, and returns its outcome as a DataFrame. Without
``warehouse_dir`` a job works in a new warehouse inside the cluster's shared folder.
"""
