SELECT
    sender_upi,
    tiles.rfm_total AS tile_total,
    tiles.risk_segment AS tile_segment,
    quartiles.rfm_total AS quartile_total,
    quartiles.risk_segment AS quartile_segment,
    tile_segment = quartile_segment || ' Risk' AS same_segment
FROM {rfm_tiles} AS tiles JOIN {rfm_segments} AS quartiles USING (sender_upi)
