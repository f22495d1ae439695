"""Readers and writers: weekly lines, archives, lookup tables, staging and exports."""
