"""Writers for the stored tables: full reloads, appends, season refreshes and deletes."""
