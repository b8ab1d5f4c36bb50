"""DataFrame -> DataFrame steps of the attribution and export."""
