"""Batch jobs that load the bronze layer from request specs or raw API responses."""
