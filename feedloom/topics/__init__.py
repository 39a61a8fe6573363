"""Broker topic maintenance: audits, sizing, rewinding, compaction and repartitioning."""
