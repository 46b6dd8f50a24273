-- The stored cost centres that the weekly file still has.
-- uses: cost_centre_dim
SELECT * FROM stored_centres SEMI JOIN cost_centre_dim USING (cost_centre_code)
