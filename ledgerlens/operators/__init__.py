"""Reusable DataFrame transforms: numbering, id maps, preparation, lookups, audits."""
