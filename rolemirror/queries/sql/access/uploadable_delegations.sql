-- The missing delegations whose main account exists.
-- uses: delegate_upload
SELECT username, delegate_username FROM delegate_upload WHERE main_exists
