SELECT SR_ID, Location_ID, ProblemObservation_ID, InternalObservation_ID, ExternalObservation_ID, ProductStatus_ID, RepairTime, IsActive FROM service_reports
