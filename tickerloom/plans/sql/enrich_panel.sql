-- uses: clean_panel, load_snapshot
SELECT * FROM clean_panel LEFT JOIN load_snapshot USING (ticker)
