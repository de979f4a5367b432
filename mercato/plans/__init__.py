"""Feed pipelines, views, dashboard tiles, reports and exports."""
