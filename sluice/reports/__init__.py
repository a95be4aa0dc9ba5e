"""Reports over the layers: data quality of raw and bronze, request version history, and
operational analytics of silver. Each report is a DataFrame -> DataFrame function."""
