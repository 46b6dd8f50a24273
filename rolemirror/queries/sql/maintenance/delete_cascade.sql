-- uses: cost_centre_dim
WITH ended AS (FROM stored_centres ANTI JOIN cost_centre_dim USING (cost_centre_code))
SELECT * FROM stored_assignments ANTI JOIN ended USING (cost_centre_code)
