-- Generation fact keyed by the hashed technology id.
-- uses: silver_generation
SELECT area_code, day, md5(technology) AS technology_id, generation_mwh, mix_share FROM silver_generation
