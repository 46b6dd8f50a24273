-- uses: cost_centre_dim
SELECT * FROM cost_centre_dim
