SELECT line_no, cost_centre_code, name, entity,
       unnest(['controller', 'cfo']) AS role, unnest([controllers, cfos]) AS people
FROM source_centres
