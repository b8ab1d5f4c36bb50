"""Writers of the export: partitioned CSV folders, flat named files, quarantine."""
