"""DataFrame-to-DataFrame operators over the fact table, pages, feeds and exports."""
