"""Readers and writers for data folders, landing folders, warehouse tables and relational databases."""
