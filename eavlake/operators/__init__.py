"""DataFrame -> DataFrame operators: parsing, unpivot, resolution, pivot, IFC, upsert."""
