-- The map holds the provider's rating keys and their Portuguese names.
SELECT DISTINCT ON (spot_id, epoch_s)
       spot_id, make_timestamp(epoch_s * 1000000) AS datetime_utc, epoch_s AS timestamp_epoch,
       rating_key AS rating_category, try_cast(rating_value AS INTEGER) AS rating_score,
       coalesce(MAP {
           'POOR': 'Ruim', 'POOR_TO_FAIR': 'Ruim para Regular', 'FAIR': 'Regular',
           'FAIR_TO_GOOD': 'Regular para Bom', 'GOOD': 'Bom', 'VERY_GOOD': 'Muito Bom',
           'GOOD_TO_EPIC': 'Bom para Épico', 'EPIC': 'Épico'
       }[rating_key], rating_key) AS rating_description_pt,
       2 * rating_value AS rating_score_normalized
FROM bronze_rating
ORDER BY record_id
