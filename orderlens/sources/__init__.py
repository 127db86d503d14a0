"""Readers: stored tables, landed files, API payloads, REST and external stores."""
