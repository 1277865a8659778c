"""Validate raw JSON payloads and decode them into typed rows."""
