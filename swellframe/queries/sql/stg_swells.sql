SELECT spot_id, datetime_utc, epoch_s AS timestamp_epoch,
       c[1].height_m AS swell_1_height_m, c[1].period_s AS swell_1_period_s,
       c[1].direction_deg AS swell_1_direction_deg,
       c[1].swell_power AS swell_1_power, c[1].impact AS swell_1_impact,
       c[2].height_m AS swell_2_height_m, c[2].period_s AS swell_2_period_s,
       c[2].direction_deg AS swell_2_direction_deg,
       c[2].swell_power AS swell_2_power, c[2].impact AS swell_2_impact,
       c[3].height_m AS swell_3_height_m, c[3].period_s AS swell_3_period_s,
       c[3].direction_deg AS swell_3_direction_deg,
       c[3].swell_power AS swell_3_power, c[3].impact AS swell_3_impact,
       c[4].height_m AS swell_4_height_m, c[4].period_s AS swell_4_period_s,
       c[4].direction_deg AS swell_4_direction_deg,
       c[4].swell_power AS swell_4_power, c[4].impact AS swell_4_impact,
       c[5].height_m AS swell_5_height_m, c[5].period_s AS swell_5_period_s,
       c[5].direction_deg AS swell_5_direction_deg,
       c[5].swell_power AS swell_5_power, c[5].impact AS swell_5_impact,
       c[6].height_m AS swell_6_height_m, c[6].period_s AS swell_6_period_s,
       c[6].direction_deg AS swell_6_direction_deg,
       c[6].swell_power AS swell_6_power, c[6].impact AS swell_6_impact,
       height_category AS primary_swell_category, direction_category AS primary_swell_direction,
       total_swell_power
FROM swell_lists
